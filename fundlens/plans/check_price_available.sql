WITH usable AS (
  SELECT CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices WHERE unit_value_pounds IS NOT NULL),
cal AS (
  SELECT CAST(d AS DATE) AS date FROM range(TIMESTAMP '2021-01-04', TIMESTAMP '2024-01-01', INTERVAL 1 DAY) t(d)),
cal2 AS (
  SELECT date, date - CAST(CASE isodow(date) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END AS INTEGER) AS working_day FROM cal)
SELECT date AS calendar_day, working_day FROM cal2
WHERE working_day NOT IN (SELECT price_date FROM usable WHERE price_date IS NOT NULL)
