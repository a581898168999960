WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT employee_id, fund_id,
         CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date,
         CASE WHEN type IN ('BuyInvestment', 'SwitchBuyInvestment') THEN COALESCE(fund_units, 0)
              ELSE -COALESCE(fund_units, 0) END AS units
  FROM trades WHERE state = 'completed'),
month_ends AS (
  SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS statement_date
  FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) t(d)),
balances AS (
  SELECT s.employee_id, s.fund_id, m.statement_date, SUM(s.units) AS units_held
  FROM settled s JOIN month_ends m ON s.trade_date <= m.statement_date
  GROUP BY s.employee_id, s.fund_id, m.statement_date
  HAVING abs(SUM(s.units)) > 0.000001),
usable AS (
  SELECT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices),
clean AS (
  SELECT fund_id, price_date, arg_max(price, id) AS unit_price
  FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL GROUP BY fund_id, price_date),
valued AS (
  SELECT b.*, c.unit_price
  FROM balances b ASOF LEFT JOIN clean c ON b.fund_id = c.fund_id AND b.statement_date >= c.price_date)
SELECT v.employee_id, v.fund_id, v.statement_date, f.fund_name, v.units_held, v.unit_price,
       v.units_held * v.unit_price AS position_value
FROM valued v LEFT JOIN funds f ON f.id = v.fund_id
