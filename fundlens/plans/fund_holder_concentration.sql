WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed'),
bal AS (
  SELECT fund_id, employee_id,
         SUM(CASE WHEN type IN ('BuyInvestment', 'SwitchBuyInvestment') THEN COALESCE(fund_units, 0)
                  ELSE -COALESCE(fund_units, 0) END) AS balance
  FROM settled WHERE trade_date IS NOT NULL AND trade_date <= DATE '2023-12-29'
  GROUP BY fund_id, employee_id),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY fund_id ORDER BY balance DESC, employee_id) AS rk
  FROM bal WHERE balance > 0.000001)
SELECT fund_id, COUNT(*) AS holders, SUM(balance) AS units_held,
       SUM(balance) FILTER (WHERE rk <= 10) / SUM(balance) AS top_share,
       arg_min(employee_id, rk) AS largest_holder
FROM pos GROUP BY fund_id
