WITH usable AS (
  SELECT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices),
clean AS (
  SELECT fund_id, price_date, arg_max(price, id) AS unit_price, MAX(id) AS price_id
  FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL GROUP BY fund_id, price_date),
r AS (
  SELECT fund_id, price_date, unit_price / lag(unit_price) OVER (PARTITION BY fund_id ORDER BY price_date) - 1 AS ret
  FROM clean),
v AS (
  SELECT fund_id, price_date,
         CASE WHEN COUNT(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS vol
  FROM r WHERE ret IS NOT NULL
  WINDOW w AS (PARTITION BY fund_id ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT r.fund_id, r.price_date,
       (SELECT v2.vol FROM v v2 WHERE v2.fund_id = r.fund_id AND v2.price_date <= r.price_date
        ORDER BY v2.price_date DESC LIMIT 1) AS volatility_20
FROM r
