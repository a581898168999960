WITH f AS (SELECT DISTINCT * FROM pay_gap_returns)
SELECT diff_mean_hourly_percent, diff_median_hourly_percent, diff_mean_bonus_percent, diff_median_bonus_percent,
       male_bonus_percent, female_bonus_percent, male_lower_quartile, female_lower_quartile,
       male_lower_middle_quartile, female_lower_middle_quartile, male_upper_middle_quartile,
       female_upper_middle_quartile, male_top_quartile, female_top_quartile, employer_size
FROM f
