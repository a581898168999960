WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed')
SELECT fund_id, CAST(date_trunc('month', trade_date) AS DATE) AS flow_month,
       SUM(CASE WHEN type IN ('BuyInvestment', 'SwitchBuyInvestment') THEN COALESCE(fund_units, 0) ELSE 0 END) AS units_in,
       SUM(CASE WHEN type IN ('SellInvestment', 'SwitchSellInvestment') THEN COALESCE(fund_units, 0) ELSE 0 END) AS units_out,
       SUM(CASE WHEN type IN ('BuyInvestment', 'SwitchBuyInvestment') THEN COALESCE(fund_units, 0)
                WHEN type IN ('SellInvestment', 'SwitchSellInvestment') THEN -COALESCE(fund_units, 0) ELSE 0 END) AS net_units,
       CAST(SUM(CASE WHEN type = 'BuyInvestment' THEN COALESCE(amount_pennies, 0) ELSE 0 END) AS BIGINT) AS pennies_in,
       CAST(SUM(CASE WHEN type = 'SellInvestment' THEN COALESCE(amount_pennies, 0) ELSE 0 END) AS BIGINT) AS pennies_out,
       COUNT(*) AS trades, COUNT(DISTINCT employee_id) AS investors
FROM settled WHERE trade_date IS NOT NULL
GROUP BY ALL
