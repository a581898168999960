WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed'),
flows AS (
  SELECT fund_id, employee_id, trade_date,
         CASE WHEN type IN ('BuyInvestment', 'SwitchBuyInvestment') THEN COALESCE(fund_units, 0)
              ELSE -COALESCE(fund_units, 0) END AS su
  FROM settled WHERE trade_date IS NOT NULL AND trade_date < DATE '2024-01-01'),
starts AS (
  SELECT DISTINCT fund_id, employee_id, DATE '2021-01-04' AS valid_from FROM flows
  UNION
  SELECT DISTINCT fund_id, employee_id, trade_date FROM flows WHERE trade_date > DATE '2021-01-04'),
periods AS (
  SELECT *, COALESCE(lead(valid_from) OVER (PARTITION BY fund_id, employee_id ORDER BY valid_from) - 1,
                     DATE '2023-12-31') AS valid_to
  FROM starts)
SELECT p.fund_id, p.employee_id, p.valid_from, CAST(p.valid_to AS DATE) AS valid_to,
       COALESCE((SELECT SUM(su) FROM flows f WHERE f.fund_id = p.fund_id AND f.employee_id = p.employee_id
          AND f.trade_date <= p.valid_from), 0) AS units_held
FROM periods p
