WITH usable AS (
  SELECT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices),
clean AS (
  SELECT fund_id, price_date, arg_max(price, id) AS unit_price
  FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL GROUP BY fund_id, price_date)
SELECT fund_id, price_date, unit_price,
       lag(price_date) OVER w AS prev_date,
       unit_price / lag(unit_price) OVER w - 1 AS daily_return
FROM clean WINDOW w AS (PARTITION BY fund_id ORDER BY price_date)
