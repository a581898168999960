-- Netting step: per (fund, employee, type) totals dated at the lowest-id dated row,
-- then per (fund, employee, date) the last type's total minus the one before it.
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
  FROM totals WHERE first_date IS NOT NULL)
SELECT a.fund_id, a.employee_id, a.first_date AS trade_date, f.fund_name,
       a.total_units - COALESCE(b.total_units, 0) AS net_units
FROM ranked a
LEFT JOIN ranked b ON a.fund_id = b.fund_id AND a.employee_id = b.employee_id
     AND a.first_date = b.first_date AND b.rn = 2
LEFT JOIN funds f ON f.id = a.fund_id
WHERE a.rn = 1
