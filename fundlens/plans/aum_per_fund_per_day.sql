-- AUM report: netted units times the trade-day price, repeated on each calendar
-- day whose working day is the trade date, placeholders for empty days, then filled.
WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed'),
totals AS (
  SELECT fund_id, employee_id, type, COALESCE(SUM(fund_units), 0) AS total_units,
         arg_min(trade_date, id) FILTER (WHERE trade_date IS NOT NULL) AS first_date
  FROM settled GROUP BY fund_id, employee_id, type),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fund_id, employee_id, first_date ORDER BY type DESC) AS rn
  FROM totals WHERE first_date IS NOT NULL),
net AS (
  SELECT a.fund_id, a.employee_id, a.first_date AS trade_date, f.fund_name,
         a.total_units - COALESCE(b.total_units, 0) AS net_units
  FROM ranked a
  LEFT JOIN ranked b ON a.fund_id = b.fund_id AND a.employee_id = b.employee_id
       AND a.first_date = b.first_date AND b.rn = 2
  LEFT JOIN funds f ON f.id = a.fund_id
  WHERE a.rn = 1),
usable AS (
  SELECT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices),
clean AS (
  SELECT fund_id, price_date, arg_max(price, id) AS unit_price
  FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL GROUP BY fund_id, price_date),
valued AS (
  SELECT n.*, n.net_units * c.unit_price AS aum FROM net n
  JOIN clean c ON c.fund_id = n.fund_id AND c.price_date = n.trade_date),
cal AS (SELECT CAST(d AS DATE) AS date FROM range(TIMESTAMP '2021-01-04', TIMESTAMP '2024-01-01', INTERVAL 1 DAY) t(d)),
cal2 AS (SELECT date, date - CAST(CASE isodow(date) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END AS INTEGER) AS working_day FROM cal),
active AS (
  SELECT cal2.date, v.fund_id, v.employee_id, v.fund_name, v.aum
  FROM valued v JOIN cal2 ON cal2.working_day = v.trade_date),
rows AS (
  SELECT * FROM active
  UNION ALL
  SELECT date, NULL, NULL, NULL, NULL FROM cal WHERE date NOT IN (SELECT date FROM active))
SELECT date,
  COALESCE(fund_id, last_value(fund_id IGNORE NULLS) OVER up, first_value(fund_id IGNORE NULLS) OVER down) AS fund_id,
  COALESCE(fund_name, last_value(fund_name IGNORE NULLS) OVER up, first_value(fund_name IGNORE NULLS) OVER down) AS fund_name,
  COALESCE(aum, last_value(aum IGNORE NULLS) OVER up, first_value(aum IGNORE NULLS) OVER down) AS aum
FROM rows
WINDOW up AS (ORDER BY date, fund_id NULLS FIRST, employee_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       down AS (ORDER BY date, fund_id NULLS FIRST, employee_id NULLS FIRST ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
