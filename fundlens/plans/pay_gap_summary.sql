WITH e AS (
  SELECT DISTINCT id, salary, region, dob, industries, gender AS raw_gender,
         CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g'))
              WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' WHEN 'non-binary' THEN 'Non-binary' END AS gender
  FROM employees),
g AS (
  SELECT gender, COUNT(id) AS headcount, AVG(salary) AS mean_salary, median(salary) AS median_salary
  FROM e WHERE gender IS NOT NULL GROUP BY gender),
b AS (SELECT mean_salary AS bm, median_salary AS bd FROM g WHERE gender = 'Male')
SELECT g.gender, g.headcount, g.mean_salary, CAST(g.median_salary AS DOUBLE) AS median_salary,
       b.bm - g.mean_salary AS mean_gap, (b.bm - g.mean_salary) / b.bm * 100 AS mean_gap_percent,
       b.bd - g.median_salary AS median_gap, (b.bd - g.median_salary) / b.bd * 100 AS median_gap_percent
FROM g LEFT JOIN b ON TRUE
