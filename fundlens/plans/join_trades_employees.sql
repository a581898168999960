WITH t AS (SELECT DISTINCT id, employee_id FROM investments),
e AS (SELECT DISTINCT id, gender, industries, salary FROM employees)
SELECT t.id, t.employee_id, e.gender, e.industries, e.salary
FROM t LEFT JOIN e ON e.id = t.employee_id
