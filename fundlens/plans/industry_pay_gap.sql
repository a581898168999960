WITH e AS (
  SELECT DISTINCT id, salary, region, dob, industries, gender AS raw_gender,
         CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g'))
              WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' WHEN 'non-binary' THEN 'Non-binary' END AS gender
  FROM employees),
c AS (SELECT * FROM e WHERE gender IN ('Female', 'Male') AND salary IS NOT NULL AND industries IS NOT NULL),
g AS (
  SELECT industries AS industry,
         COUNT(*) FILTER (WHERE gender = 'Female') AS women, COUNT(*) FILTER (WHERE gender = 'Male') AS men,
         AVG(salary) FILTER (WHERE gender = 'Female') AS female_mean, AVG(salary) FILTER (WHERE gender = 'Male') AS male_mean,
         CAST(median(salary) FILTER (WHERE gender = 'Female') AS DOUBLE) AS female_median,
         CAST(median(salary) FILTER (WHERE gender = 'Male') AS DOUBLE) AS male_median
  FROM c GROUP BY industries)
SELECT *, (male_mean - female_mean) / male_mean * 100 AS mean_gap_percent,
       (male_median - female_median) / male_median * 100 AS median_gap_percent
FROM g
