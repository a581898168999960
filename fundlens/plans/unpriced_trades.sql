WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed'),
usable AS (
  SELECT DISTINCT fund_id, CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices WHERE unit_value_pounds IS NOT NULL)
SELECT s.id, s.fund_id, s.trade_date,
       (SELECT MAX(price_date) FROM usable u WHERE u.fund_id = s.fund_id AND u.price_date < s.trade_date) AS last_priced_on,
       isodow(s.trade_date) >= 6 AS weekend
FROM settled s
WHERE s.trade_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM usable u WHERE u.fund_id = s.fund_id AND u.price_date = s.trade_date)
