-- Units report: absolute netted units on their own date, one placeholder per
-- quiet day, then a forward and a backward fill over (date, fund_id, employee_id).
WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed'),
totals AS (
  SELECT fund_id, employee_id, type, COALESCE(SUM(fund_units), 0) AS total_units,
         arg_min(trade_date, id) FILTER (WHERE trade_date IS NOT NULL) AS first_date
  FROM settled GROUP BY fund_id, employee_id, type),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fund_id, employee_id, first_date ORDER BY type DESC) AS rn
  FROM totals WHERE first_date IS NOT NULL),
net AS (
  SELECT a.fund_id, a.employee_id, a.first_date AS trade_date, f.fund_name,
         a.total_units - COALESCE(b.total_units, 0) AS net_units
  FROM ranked a
  LEFT JOIN ranked b ON a.fund_id = b.fund_id AND a.employee_id = b.employee_id
       AND a.first_date = b.first_date AND b.rn = 2
  LEFT JOIN funds f ON f.id = a.fund_id
  WHERE a.rn = 1),
cal AS (SELECT CAST(d AS DATE) AS date FROM range(TIMESTAMP '2021-01-04', TIMESTAMP '2024-01-01', INTERVAL 1 DAY) t(d)),
active AS (
  SELECT trade_date AS date, fund_id, employee_id, fund_name, abs(net_units) AS units
  FROM net WHERE trade_date >= DATE '2021-01-04' AND trade_date < DATE '2024-01-01'),
rows AS (
  SELECT * FROM active
  UNION ALL
  SELECT date, NULL, NULL, NULL, NULL FROM cal WHERE date NOT IN (SELECT date FROM active))
SELECT date,
  COALESCE(fund_name, last_value(fund_name IGNORE NULLS) OVER up, first_value(fund_name IGNORE NULLS) OVER down) AS fund_name,
  COALESCE(units, last_value(units IGNORE NULLS) OVER up, first_value(units IGNORE NULLS) OVER down) AS number_of_units_held,
  COALESCE(employee_id, last_value(employee_id IGNORE NULLS) OVER up, first_value(employee_id IGNORE NULLS) OVER down) AS employee_id
FROM rows
WINDOW up AS (ORDER BY date, fund_id NULLS FIRST, employee_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       down AS (ORDER BY date, fund_id NULLS FIRST, employee_id NULLS FIRST ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
