WITH usable AS (
  SELECT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices),
clean AS (
  SELECT fund_id, price_date, arg_max(price, id) AS unit_price
  FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL GROUP BY fund_id, price_date),
cal AS (
  SELECT CAST(d AS DATE) AS date FROM range(TIMESTAMP '2021-01-04', TIMESTAMP '2024-01-01', INTERVAL 1 DAY) t(d)),
cal2 AS (
  SELECT date, date - CAST(CASE isodow(date) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END AS INTEGER) AS working_day FROM cal)
SELECT cal2.date, c.unit_price AS price_of_unit, c.fund_id
FROM cal2 JOIN clean c ON c.price_date = cal2.working_day
