WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed'),
per_holder AS (
  SELECT fund_id, CAST(date_trunc('month', trade_date) AS DATE) AS flow_month, employee_id,
         SUM(CASE WHEN type IN ('BuyInvestment', 'SwitchBuyInvestment') THEN COALESCE(fund_units, 0) ELSE 0 END) AS units_in,
         SUM(CASE WHEN type IN ('SellInvestment', 'SwitchSellInvestment') THEN COALESCE(fund_units, 0) ELSE 0 END) AS units_out,
         COUNT(*) AS trades
  FROM settled WHERE trade_date IS NOT NULL
  GROUP BY ALL),
emp AS (
  SELECT DISTINCT id,
         CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g'))
              WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' WHEN 'non-binary' THEN 'Non-binary' END AS g,
         industries
  FROM employees)
SELECT p.fund_id, p.flow_month, COALESCE(e.g, 'Unknown') AS gender, COALESCE(e.industries, 'Unknown') AS industry,
       SUM(p.units_in) AS units_in, SUM(p.units_out) AS units_out, SUM(p.units_in) - SUM(p.units_out) AS net_units,
       SUM(p.trades) AS trades, COUNT(*) AS investors
FROM per_holder p LEFT JOIN emp e ON e.id = p.employee_id
GROUP BY ALL
