WITH t AS (SELECT DISTINCT id, fund_id, employee_id, state FROM investments),
flags AS (
  SELECT t.*, t.fund_id NOT IN (SELECT id FROM funds) AS no_fund,
         t.employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL) AS no_emp
  FROM t)
SELECT id, fund_id, employee_id, state,
       CASE WHEN no_fund AND no_emp THEN 'both' WHEN no_fund THEN 'fund' ELSE 'employee' END AS missing
FROM flags WHERE no_fund OR no_emp
