WITH f AS (SELECT DISTINCT * FROM pay_gap_returns),
latest AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY employer_id, due_date ORDER BY date_submitted DESC, employer_name DESC NULLS LAST, employer_id DESC NULLS LAST, address DESC NULLS LAST, post_code DESC NULLS LAST, company_number DESC NULLS LAST, sic_codes DESC NULLS LAST, diff_mean_hourly_percent DESC NULLS LAST, diff_median_hourly_percent DESC NULLS LAST, diff_mean_bonus_percent DESC NULLS LAST, diff_median_bonus_percent DESC NULLS LAST, male_bonus_percent DESC NULLS LAST, female_bonus_percent DESC NULLS LAST, male_lower_quartile DESC NULLS LAST, female_lower_quartile DESC NULLS LAST, male_lower_middle_quartile DESC NULLS LAST, female_lower_middle_quartile DESC NULLS LAST, male_upper_middle_quartile DESC NULLS LAST, female_upper_middle_quartile DESC NULLS LAST, male_top_quartile DESC NULLS LAST, female_top_quartile DESC NULLS LAST, company_link_to_gpg_info DESC NULLS LAST, responsible_person DESC NULLS LAST, employer_size DESC NULLS LAST, current_name DESC NULLS LAST, submitted_after_the_deadline DESC NULLS LAST, due_date DESC NULLS LAST, date_submitted DESC NULLS LAST) = 1)
SELECT CAST(year(due_date) AS INTEGER) AS reporting_year, COUNT(*) AS filings,
       COUNT(*) FILTER (WHERE submitted_after_the_deadline) AS flagged_late,
       COUNT(*) FILTER (WHERE date_submitted >= due_date + INTERVAL 1 DAY) AS after_due,
       COUNT(*) FILTER (WHERE submitted_after_the_deadline <> (date_submitted >= due_date + INTERVAL 1 DAY)) AS disagree,
       CAST(COUNT(*) FILTER (WHERE submitted_after_the_deadline) AS DOUBLE) / COUNT(*) AS late_share
FROM latest GROUP BY ALL
