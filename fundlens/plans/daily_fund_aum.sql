WITH trades AS (SELECT DISTINCT * FROM investments),
settled AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed'),
flows AS (
  SELECT fund_id, trade_date,
         CASE WHEN type IN ('BuyInvestment', 'SwitchBuyInvestment') THEN COALESCE(fund_units, 0)
              ELSE -COALESCE(fund_units, 0) END AS su
  FROM settled WHERE trade_date IS NOT NULL),
fs AS (SELECT DISTINCT fund_id FROM flows WHERE trade_date < DATE '2024-01-01'),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2021-01-04', TIMESTAMP '2024-01-01', INTERVAL 1 DAY) t(d)),
held AS (
  SELECT fs.fund_id, cal.day AS holding_date,
         COALESCE((SELECT SUM(su) FROM flows x WHERE x.fund_id = fs.fund_id AND x.trade_date <= cal.day), 0) AS units_held
  FROM fs, cal),
usable AS (
  SELECT id, fund_id, unit_value_pounds AS price,
         CASE WHEN regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(amount_on, '%d/%m/%Y') AS DATE) END AS price_date
  FROM fund_prices),
clean AS (
  SELECT fund_id, price_date, arg_max(price, id) AS unit_price
  FROM usable WHERE price_date IS NOT NULL AND price IS NOT NULL GROUP BY fund_id, price_date),
valued AS (
  SELECT h.*, c.unit_price FROM held h ASOF LEFT JOIN clean c
  ON h.fund_id = c.fund_id AND h.holding_date >= c.price_date)
SELECT v.fund_id, v.holding_date, f.fund_name, v.units_held, v.unit_price, v.units_held * v.unit_price AS aum
FROM valued v LEFT JOIN funds f ON f.id = v.fund_id
