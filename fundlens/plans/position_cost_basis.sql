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
pos AS (
  SELECT t.employee_id, t.fund_id,
         SUM(CASE WHEN type IN ('BuyInvestment', 'SwitchBuyInvestment') THEN COALESCE(fund_units, 0)
                  ELSE -COALESCE(fund_units, 0) END) AS units_held,
         SUM(fund_units) FILTER (type = 'BuyInvestment' AND fund_units > 0 AND amount_pennies IS NOT NULL) AS units_bought,
         SUM(amount_pennies) FILTER (type = 'BuyInvestment' AND fund_units > 0) AS cost_pennies,
         SUM(fund_units) FILTER (type = 'SwitchBuyInvestment' AND fund_units > 0 AND c.unit_price IS NOT NULL)
           AS units_switched_in,
         SUM(fund_units * c.unit_price) FILTER (type = 'SwitchBuyInvestment' AND fund_units > 0) AS value_switched_in
  FROM settled t LEFT JOIN clean c ON c.fund_id = t.fund_id AND c.price_date = t.trade_date
  WHERE trade_date IS NOT NULL AND trade_date <= DATE '2023-12-29'
  GROUP BY t.employee_id, t.fund_id
  HAVING abs(units_held) > 0.000001),
px AS (SELECT fund_id, arg_max(unit_price, price_date) AS unit_price FROM clean
       WHERE price_date <= DATE '2023-12-29' GROUP BY fund_id),
valued AS (
  SELECT p.*, (COALESCE(cost_pennies / 100.0, 0) + COALESCE(value_switched_in, 0))
              / NULLIF(COALESCE(units_bought, 0) + COALESCE(units_switched_in, 0), 0) AS average_buy_price,
         x.unit_price
  FROM pos p LEFT JOIN px x ON x.fund_id = p.fund_id)
SELECT employee_id, fund_id, units_held, units_bought, CAST(cost_pennies AS BIGINT) AS cost_pennies,
       units_switched_in, value_switched_in,
       average_buy_price, unit_price, units_held * unit_price AS market_value,
       units_held * (unit_price - average_buy_price) AS unrealised_gain
FROM valued
