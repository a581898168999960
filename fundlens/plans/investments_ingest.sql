WITH rows AS (SELECT DISTINCT * FROM investments),
per_id AS (SELECT id, COUNT(*) AS versions, min((state, fund_id, fund_price_on, type, fund_units, amount_pennies, employee_id)) AS r
           FROM rows GROUP BY id),
t AS (
  SELECT id, versions, r[1] AS state, r[2] AS fund_id, r[3] AS fund_price_on, r[4] AS type, r[5] AS fund_units,
         r[7] AS employee_id,
         CASE WHEN regexp_full_match(r[3], '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(r[3], '%Y-%m-%d') AS DATE) END AS trade_date
  FROM per_id),
v AS (
  SELECT id, trade_date,
    CASE WHEN versions > 1 THEN 'duplicate_id'
         WHEN state IS NULL OR state NOT IN ('completed', 'rejected', 'in_progress', 'created') THEN 'bad_state'
         WHEN type IS NULL OR type NOT IN ('BuyInvestment', 'SellInvestment', 'SwitchBuyInvestment', 'SwitchSellInvestment') THEN 'bad_type'
         WHEN fund_units IS NULL OR fund_units < 0 THEN 'bad_units'
         WHEN fund_id NOT IN (SELECT id FROM funds) THEN 'unknown_fund'
         WHEN employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL) THEN 'unknown_employee'
         WHEN state = 'completed' AND trade_date IS NULL THEN 'bad_date' END AS reason
  FROM t)
SELECT id, CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantined' END AS status, reason, trade_date FROM v
