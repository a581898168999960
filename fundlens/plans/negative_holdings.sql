WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed'),
daily AS (
  SELECT fund_id, employee_id, trade_date,
         SUM(CASE WHEN type IN ('BuyInvestment', 'SwitchBuyInvestment') THEN COALESCE(fund_units, 0)
                  ELSE -COALESCE(fund_units, 0) END) AS flow
  FROM settled WHERE trade_date IS NOT NULL GROUP BY ALL),
bal AS (
  SELECT *, SUM(flow) OVER (PARTITION BY fund_id, employee_id ORDER BY trade_date) AS balance FROM daily)
SELECT fund_id, employee_id, MIN(trade_date) FILTER (WHERE balance < -0.000001) AS first_negative_date,
       MIN(balance) AS min_balance, arg_max(balance, trade_date) AS final_balance
FROM bal GROUP BY fund_id, employee_id
HAVING COUNT(*) FILTER (WHERE balance < -0.000001) > 0
