WITH usable AS (
  SELECT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices),
clean AS (
  SELECT fund_id, price_date, arg_max(price, id) AS unit_price
  FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL GROUP BY fund_id, price_date),
grid AS (
  SELECT f.id AS fund_id, CAST(d AS DATE) AS price_date
  FROM (SELECT DISTINCT id FROM funds) f, range(TIMESTAMP '2021-01-04', TIMESTAMP '2024-01-01', INTERVAL 1 DAY) t(d))
SELECT g.fund_id, g.price_date, c.price_date AS priced_on, c.unit_price
FROM grid g ASOF LEFT JOIN clean c ON g.fund_id = c.fund_id AND g.price_date >= c.price_date
