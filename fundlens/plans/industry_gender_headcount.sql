WITH e AS (SELECT DISTINCT * FROM employees)
SELECT gender AS employee_gender, industries AS industry_worked_at, COUNT(*) AS no_of_employee
FROM e WHERE gender IS NOT NULL AND industries IS NOT NULL GROUP BY ALL
