WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed'),
usable AS (
  SELECT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices),
clean AS (
  SELECT fund_id, price_date, arg_max(price, id) AS unit_price
  FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL GROUP BY fund_id, price_date),
m AS (
  SELECT s.id, s.amount_pennies, s.fund_units * c.unit_price * 100 AS implied_pennies
  FROM settled s JOIN clean c ON c.fund_id = s.fund_id AND c.price_date = s.trade_date
  WHERE s.type IN ('BuyInvestment', 'SellInvestment') AND s.fund_units > 0 AND s.amount_pennies IS NOT NULL)
SELECT id, amount_pennies, implied_pennies, amount_pennies / implied_pennies - 1 AS deviation
FROM m WHERE abs(amount_pennies / implied_pennies - 1) > 0.25
