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
legs AS (
  SELECT l.id, l.employee_id, l.trade_date, l.type, l.fund_id, l.fund_units, l.fund_units * c.unit_price AS value,
         lead(l.id) OVER (PARTITION BY l.employee_id, l.trade_date ORDER BY l.id) AS next_id
  FROM settled l LEFT JOIN clean c ON c.fund_id = l.fund_id AND c.price_date = l.trade_date
  WHERE l.trade_date IS NOT NULL AND l.type IN ('SwitchSellInvestment', 'SwitchBuyInvestment')),
s AS (SELECT * FROM legs WHERE type = 'SwitchSellInvestment'),
b AS (SELECT * FROM legs WHERE type = 'SwitchBuyInvestment')
SELECT CAST(date_trunc('month', s.trade_date) AS DATE) AS switch_month, s.fund_id AS from_fund_id,
       b.fund_id AS to_fund_id, COUNT(*) AS switches,
       SUM(s.fund_units) AS units_sold, SUM(b.fund_units) AS units_bought,
       SUM(s.value) AS value_sold, SUM(b.value) AS value_bought,
       COUNT(*) FILTER (WHERE s.value IS NULL OR b.value IS NULL) AS unpriced_switches
FROM s JOIN b ON s.employee_id = b.employee_id AND s.trade_date = b.trade_date AND s.next_id = b.id
GROUP BY ALL
