WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed')
SELECT s.fund_id, s.employee_id, s.type, COALESCE(SUM(s.fund_units), 0) AS total_units,
       arg_min(s.trade_date, s.id) FILTER (WHERE s.trade_date IS NOT NULL) AS first_date,
       COUNT(*) AS trades, any_value(f.fund_name) AS fund_name
FROM settled s LEFT JOIN funds f ON f.id = s.fund_id
GROUP BY s.fund_id, s.employee_id, s.type
