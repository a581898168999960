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
emp AS (
  SELECT DISTINCT id,
         CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g'))
              WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' WHEN 'non-binary' THEN 'Non-binary' END AS g
  FROM employees),
usable AS (
  SELECT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices),
clean AS (
  SELECT fund_id, price_date, arg_max(price, id) AS unit_price
  FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL GROUP BY fund_id, price_date),
px AS (SELECT fund_id, arg_max(unit_price, price_date) AS unit_price FROM clean
       WHERE price_date <= DATE '2023-12-29' GROUP BY fund_id),
grp AS (
  SELECT b.fund_id, COALESCE(e.g, 'Unknown') AS gender, COUNT(*) AS holders, SUM(b.balance) AS units_held
  FROM bal b LEFT JOIN emp e ON e.id = b.employee_id
  WHERE abs(b.balance) > 0.000001 GROUP BY ALL)
SELECT grp.*, grp.units_held * px.unit_price AS aum FROM grp LEFT JOIN px ON px.fund_id = grp.fund_id
