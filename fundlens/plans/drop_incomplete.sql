WITH f AS (SELECT DISTINCT * FROM pay_gap_returns),
firsts AS (
  SELECT employer_size, MIN((date_submitted, employer_id)) AS first_seen FROM pay_gap_returns GROUP BY employer_size),
codes AS (
  SELECT employer_size, CAST(row_number() OVER (ORDER BY first_seen, employer_size NULLS FIRST) - 1 AS INTEGER) AS code
  FROM firsts)
SELECT diff_mean_hourly_percent, diff_median_hourly_percent, diff_mean_bonus_percent, diff_median_bonus_percent,
       male_bonus_percent, female_bonus_percent, male_lower_quartile, female_lower_quartile,
       male_lower_middle_quartile, female_lower_middle_quartile, male_upper_middle_quartile,
       female_upper_middle_quartile, male_top_quartile, female_top_quartile, c.code AS employer_size
FROM f JOIN codes c ON c.employer_size IS NOT DISTINCT FROM f.employer_size
WHERE diff_mean_hourly_percent IS NOT NULL AND diff_median_hourly_percent IS NOT NULL
  AND diff_mean_bonus_percent IS NOT NULL AND diff_median_bonus_percent IS NOT NULL
  AND male_bonus_percent IS NOT NULL AND female_bonus_percent IS NOT NULL
  AND male_lower_quartile IS NOT NULL AND female_lower_quartile IS NOT NULL
  AND male_lower_middle_quartile IS NOT NULL AND female_lower_middle_quartile IS NOT NULL
  AND male_upper_middle_quartile IS NOT NULL AND female_upper_middle_quartile IS NOT NULL
  AND male_top_quartile IS NOT NULL AND female_top_quartile IS NOT NULL
