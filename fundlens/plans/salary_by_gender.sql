WITH e AS (SELECT DISTINCT * FROM employees),
g AS (
  SELECT gender AS employee_gender, CAST(COALESCE(SUM(salary), 0) AS BIGINT) AS no_of_employee,
         AVG(salary) AS average_employee_salary
  FROM e WHERE gender IS NOT NULL GROUP BY gender)
SELECT *, average_employee_salary - lag(average_employee_salary) OVER (ORDER BY employee_gender) AS salary_difference
FROM g
