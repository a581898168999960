WITH e AS (
  SELECT DISTINCT id, salary, region, dob, industries, gender AS raw_gender,
         CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g'))
              WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' WHEN 'non-binary' THEN 'Non-binary' END AS gender
  FROM employees),
c AS (SELECT id, salary, gender = 'Female' AS female FROM e WHERE gender IN ('Female', 'Male') AND salary IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM c),
pos AS (SELECT c.*, row_number() OVER (ORDER BY salary, id) AS p FROM c),
q AS (
  SELECT female, CASE WHEN p <= floor(n / 4) THEN 1 WHEN p <= floor(2 * n / 4) THEN 2
                      WHEN p <= floor(3 * n / 4) THEN 3 ELSE 4 END AS quartile
  FROM pos, n),
s AS (SELECT quartile, AVG(CASE WHEN female THEN 100.0 ELSE 0.0 END) AS share FROM q GROUP BY quartile),
m AS (
  SELECT COUNT(*) AS staff,
         AVG(salary) FILTER (WHERE female) AS fmean, AVG(salary) FILTER (WHERE NOT female) AS mmean,
         median(salary) FILTER (WHERE female) AS fmed, median(salary) FILTER (WHERE NOT female) AS mmed
  FROM c)
SELECT staff, (mmean - fmean) / mmean * 100 AS diff_mean_percent, (mmed - fmed) / mmed * 100 AS diff_median_percent,
       (SELECT share FROM s WHERE quartile = 1) AS female_lower_quartile,
       (SELECT share FROM s WHERE quartile = 2) AS female_lower_middle_quartile,
       (SELECT share FROM s WHERE quartile = 3) AS female_upper_middle_quartile,
       (SELECT share FROM s WHERE quartile = 4) AS female_top_quartile
FROM m
