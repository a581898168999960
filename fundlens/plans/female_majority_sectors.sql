WITH e AS (
  SELECT DISTINCT id, salary, region, dob, industries, gender AS raw_gender,
         CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g'))
              WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' WHEN 'non-binary' THEN 'Non-binary' END AS gender
  FROM employees),
g AS (
  SELECT industries AS industry, COUNT(*) FILTER (WHERE gender = 'Female') AS women,
         COUNT(*) FILTER (WHERE gender = 'Male') AS men
  FROM e WHERE industries IS NOT NULL GROUP BY industries)
SELECT industry, women, men, CAST(women AS DOUBLE) / NULLIF(women + men, 0) AS female_share, women > men AS women_lead
FROM g
