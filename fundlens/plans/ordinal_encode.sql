WITH firsts AS (
  SELECT employer_size, MIN((date_submitted, employer_id)) AS first_seen FROM pay_gap_returns GROUP BY employer_size)
SELECT employer_size, CAST(row_number() OVER (ORDER BY first_seen, employer_size NULLS FIRST) - 1 AS INTEGER) AS code
FROM firsts
