WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed')
SELECT id, fund_id, employee_id, trade_date, dayname(trade_date) AS day_name
FROM settled WHERE trade_date IS NOT NULL AND isodow(trade_date) >= 6
