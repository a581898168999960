WITH counted AS (
    SELECT industries AS industry, upper(trim(gender)) = 'FEMALE' AS woman, salary
    FROM (SELECT DISTINCT * FROM employees)
    WHERE upper(trim(gender)) IN ('FEMALE', 'MALE') AND salary IS NOT NULL
), per AS (
    SELECT industry,
           count(*) FILTER (woman) / (SELECT count(*) FROM counted WHERE woman) AS women_share,
           count(*) FILTER (NOT woman) / (SELECT count(*) FROM counted WHERE NOT woman) AS men_share,
           avg(salary) FILTER (woman) AS female_mean, avg(salary) FILTER (NOT woman) AS male_mean
    FROM counted GROUP BY industry
)
SELECT *, round((men_share - women_share)
                * (coalesce(male_mean, female_mean) - (SELECT avg(salary) FROM counted WHERE NOT woman)), 2) AS mix_effect,
       round(women_share * (coalesce(male_mean, female_mean) - coalesce(female_mean, male_mean)), 2) AS pay_effect
FROM per
WHERE (SELECT bool_or(woman) AND NOT bool_and(woman) FROM counted)
