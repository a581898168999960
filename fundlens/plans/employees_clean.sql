WITH e AS (SELECT DISTINCT * FROM employees)
SELECT id, CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g'))
              WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' WHEN 'non-binary' THEN 'Non-binary' END AS gender,
       region, salary, dob, industries
FROM e
