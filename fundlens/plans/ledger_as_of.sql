-- Latest non-null value per field by (recorded_at, update_id), else the snapshot value.
WITH base AS (SELECT DISTINCT * FROM investments),
u AS (SELECT DISTINCT * FROM trade_updates WHERE recorded_at <= TIMESTAMPTZ '2022-06-30 23:59:59.999999+00'),
l AS (
  SELECT investment_id AS id,
    last(state ORDER BY recorded_at, update_id) FILTER (WHERE state IS NOT NULL) AS state,
    last(fund_id ORDER BY recorded_at, update_id) FILTER (WHERE fund_id IS NOT NULL) AS fund_id,
    last(fund_price_on ORDER BY recorded_at, update_id) FILTER (WHERE fund_price_on IS NOT NULL) AS fund_price_on,
    last(type ORDER BY recorded_at, update_id) FILTER (WHERE type IS NOT NULL) AS type,
    last(fund_units ORDER BY recorded_at, update_id) FILTER (WHERE fund_units IS NOT NULL) AS fund_units,
    last(amount_pennies ORDER BY recorded_at, update_id) FILTER (WHERE amount_pennies IS NOT NULL) AS amount_pennies,
    last(employee_id ORDER BY recorded_at, update_id) FILTER (WHERE employee_id IS NOT NULL) AS employee_id
  FROM u GROUP BY investment_id)
SELECT COALESCE(b.id, l.id) AS id, COALESCE(l.state, b.state) AS state, COALESCE(l.fund_id, b.fund_id) AS fund_id,
       COALESCE(l.fund_price_on, b.fund_price_on) AS fund_price_on, COALESCE(l.type, b.type) AS type,
       COALESCE(l.fund_units, b.fund_units) AS fund_units, COALESCE(l.amount_pennies, b.amount_pennies) AS amount_pennies,
       COALESCE(l.employee_id, b.employee_id) AS employee_id
FROM base b FULL OUTER JOIN l ON l.id = b.id
