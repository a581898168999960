WITH e AS (
  SELECT DISTINCT id,
         COALESCE(CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g'))
              WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' WHEN 'non-binary' THEN 'Non-binary' END, 'Unknown') AS gender
  FROM employees),
inv AS (SELECT DISTINCT employee_id FROM investments WHERE state = 'completed')
SELECT gender, COUNT(DISTINCT id) AS staff,
       COUNT(DISTINCT id) FILTER (WHERE id IN (SELECT employee_id FROM inv)) AS investors,
       CAST(COUNT(DISTINCT id) FILTER (WHERE id IN (SELECT employee_id FROM inv)) AS DOUBLE) / COUNT(DISTINCT id) AS participation
FROM e GROUP BY gender
