WITH t AS (SELECT DISTINCT * FROM investments)
SELECT fund_id,
       COUNT(*) FILTER (WHERE state = 'completed') AS completed,
       COUNT(*) FILTER (WHERE state = 'rejected') AS rejected,
       COUNT(*) FILTER (WHERE state = 'in_progress') AS in_progress,
       COUNT(*) FILTER (WHERE state = 'created') AS created,
       CAST(COUNT(*) FILTER (WHERE state = 'rejected') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE state IN ('completed', 'rejected')), 0) AS rejection_rate
FROM t GROUP BY fund_id
