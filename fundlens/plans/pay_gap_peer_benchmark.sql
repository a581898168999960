WITH latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM pay_gap_returns)
    QUALIFY row_number() OVER (PARTITION BY employer_id, due_date ORDER BY date_submitted DESC) = 1
), members AS (
    SELECT DISTINCT employer_id, year(due_date) AS reporting_year, left(regexp_extract(entry, '^\s*([0-9]{5})\s*$', 1), 2) AS sector,
           diff_mean_hourly_percent AS gap
    FROM latest, unnest(string_split(sic_codes, ',')) AS codes(entry)
    WHERE diff_mean_hourly_percent IS NOT NULL AND regexp_matches(entry, '^\s*[0-9]{5}\s*$')
)
SELECT employer_id, reporting_year::INTEGER AS reporting_year, sector, gap,
       count(*) OVER peers AS filers, median(gap) OVER peers AS sector_median,
       (rank() OVER (PARTITION BY reporting_year, sector ORDER BY gap) - 1) / count(*) OVER peers AS share_lower
FROM members
WINDOW peers AS (PARTITION BY reporting_year, sector)
