WITH usable AS (
  SELECT DISTINCT fund_id,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices WHERE unit_value_pounds IS NOT NULL),
p AS (SELECT * FROM usable WHERE price_date IS NOT NULL),
spans AS (SELECT fund_id, MIN(price_date) AS lo, MAX(price_date) AS hi FROM p GROUP BY fund_id),
days AS (
  SELECT s.fund_id, CAST(d AS DATE) AS missing_date
  FROM spans s, range(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT fund_id, missing_date, missing_date NOT IN (SELECT price_date FROM p) AS all_funds_missing
FROM days
WHERE isodow(missing_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.fund_id = days.fund_id AND p.price_date = days.missing_date)
