WITH usable AS (
  SELECT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices),
clean AS (
  SELECT fund_id, price_date, arg_max(price, id) AS unit_price, MAX(id) AS price_id
  FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL GROUP BY fund_id, price_date),
d AS (
  SELECT fund_id, price_date, unit_price,
         MAX(unit_price) OVER (PARTITION BY fund_id ORDER BY price_date) AS peak,
         1 - unit_price / MAX(unit_price) OVER (PARTITION BY fund_id ORDER BY price_date) AS dd
  FROM clean),
t AS (
  SELECT fund_id, MAX(dd) AS mdd, arg_min(price_date, (-dd, price_date)) AS trough_date,
         arg_min(peak, (-dd, price_date)) AS peak_price
  FROM d GROUP BY fund_id)
SELECT t.fund_id, CASE WHEN t.mdd > 0 THEN t.mdd ELSE 0.0 END AS max_drawdown,
       CASE WHEN t.mdd > 0 THEN (SELECT MIN(price_date) FROM d WHERE d.fund_id = t.fund_id
                                 AND d.price_date <= t.trough_date AND d.unit_price = t.peak_price) END AS peak_date,
       CASE WHEN t.mdd > 0 THEN t.trough_date END AS trough_date
FROM t
