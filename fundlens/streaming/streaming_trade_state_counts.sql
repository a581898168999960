WITH base AS (SELECT DISTINCT * FROM investments),
u AS (SELECT DISTINCT * FROM trade_updates),
l AS (SELECT investment_id AS id, last(state ORDER BY recorded_at, update_id) AS state FROM u GROUP BY investment_id),
merged AS (SELECT COALESCE(b.id, l.id) AS id, COALESCE(l.state, b.state) AS state
           FROM (SELECT DISTINCT id, state FROM base) b FULL OUTER JOIN l ON l.id = b.id)
SELECT state, COUNT(*) AS trades FROM merged GROUP BY state
