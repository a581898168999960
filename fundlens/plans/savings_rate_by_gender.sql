WITH trades AS (SELECT DISTINCT * FROM investments),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(fund_price_on, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(fund_price_on, '%Y-%m-%d') AS DATE) END AS trade_date
  FROM trades WHERE state = 'completed' AND type = 'BuyInvestment'),
invested AS (
  SELECT employee_id, CAST(year(trade_date) AS INTEGER) AS year, SUM(COALESCE(amount_pennies, 0)) / 100 AS money
  FROM dated WHERE trade_date IS NOT NULL GROUP BY ALL),
staff AS (
  SELECT id, salary, industries AS industry,
         CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male'
              WHEN 'non-binary' THEN 'Non-binary' ELSE 'Unknown' END AS gender
  FROM (SELECT DISTINCT * FROM employees) WHERE salary > 0),
rates AS (
  SELECT y.year, s.gender, s.industry, s.salary, COALESCE(i.money, 0) / s.salary AS rate
  FROM staff s CROSS JOIN (SELECT DISTINCT year FROM invested) y
  LEFT JOIN invested i ON i.employee_id = s.id AND i.year = y.year)
SELECT year, gender, industry, COUNT(*) AS staff, COUNT(*) FILTER (rate > 0) AS savers, AVG(salary) AS mean_salary,
       AVG(rate) AS mean_rate, median(rate) FILTER (rate > 0) AS median_saver_rate
FROM rates GROUP BY ALL
