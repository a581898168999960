WITH trades AS (SELECT DISTINCT * FROM investments),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date,
         CAST(COALESCE(fund_units, 0) AS DECIMAL(28, 10)) AS units, type LIKE '%Buy%' AS bought
  FROM trades WHERE state = 'completed'),
settled AS (SELECT * FROM dated WHERE trade_date < DATE '2024-01-01'),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2021-01-01', DATE '2023-12-31', INTERVAL 1 DAY) s(d)),
grid AS (SELECT fund_id, day FROM (SELECT DISTINCT fund_id FROM settled), days),
flows AS (
  SELECT fund_id, GREATEST(trade_date, DATE '2021-01-01') AS day, SUM(CASE WHEN bought THEN units ELSE -units END) AS net,
         SUM(CASE WHEN bought AND trade_date >= DATE '2021-01-01' THEN units ELSE 0 END) AS units_in,
         SUM(CASE WHEN NOT bought AND trade_date >= DATE '2021-01-01' THEN units ELSE 0 END) AS units_out
  FROM settled GROUP BY ALL),
held AS (
  SELECT g.fund_id, g.day, COALESCE(units_in, 0) AS units_in, COALESCE(units_out, 0) AS units_out,
         SUM(COALESCE(net, 0)) OVER (PARTITION BY g.fund_id ORDER BY g.day) AS units_held
  FROM grid g LEFT JOIN flows f ON f.fund_id IS NOT DISTINCT FROM g.fund_id AND f.day = g.day),
months AS (
  SELECT fund_id, CAST(date_trunc('month', day) AS DATE) AS flow_month, CAST(SUM(units_in) AS DOUBLE) AS units_bought,
         CAST(SUM(units_out) AS DOUBLE) AS units_sold, CAST(SUM(units_held) AS DOUBLE) / COUNT(*) AS average_units
  FROM held GROUP BY ALL)
SELECT *, CASE WHEN average_units > 0.000001 THEN (units_bought + units_sold) / average_units END AS turnover
FROM months
