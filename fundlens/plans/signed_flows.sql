WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed')
SELECT fund_id, employee_id, trade_date,
       SUM(CASE WHEN type IN ('BuyInvestment', 'SwitchBuyInvestment') THEN COALESCE(fund_units, 0)
                ELSE -COALESCE(fund_units, 0) END) AS net_units
FROM settled WHERE trade_date IS NOT NULL
GROUP BY fund_id, employee_id, trade_date
