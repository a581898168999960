WITH usable AS (
  SELECT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices),
clean AS (
  SELECT fund_id, price_date, arg_max(price, id) AS unit_price, MAX(id) AS price_id
  FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL GROUP BY fund_id, price_date),
s AS (
  SELECT *, CASE WHEN lag(unit_price) OVER (PARTITION BY fund_id ORDER BY price_date) IS NOT DISTINCT FROM unit_price
                 THEN 0 ELSE 1 END AS new_run
  FROM clean),
g AS (SELECT *, SUM(new_run) OVER (PARTITION BY fund_id ORDER BY price_date) AS run FROM s)
SELECT fund_id, MIN(price_date) AS first_date, MAX(price_date) AS last_date, COUNT(*) AS dates, any_value(unit_price) AS price
FROM g GROUP BY fund_id, run HAVING COUNT(*) >= 5
