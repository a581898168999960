WITH usable AS (
  SELECT DISTINCT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices)
SELECT fund_id, price_date, COUNT(DISTINCT id) AS versions, MIN(price) AS min_price, MAX(price) AS max_price,
       MAX(id) AS winning_id, arg_max(price, id) AS winning_price
FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL
GROUP BY fund_id, price_date HAVING COUNT(DISTINCT price) >= 2
