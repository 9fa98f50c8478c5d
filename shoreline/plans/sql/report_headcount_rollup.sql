WITH a AS (
  SELECT s.salary, d.department_name, m.first_name || ' ' || m.last_name AS manager_name
  FROM staff s JOIN departments d USING (department_id) LEFT JOIN staff m ON m.employee_id = s.manager_id
  WHERE s.is_active)
SELECT department_name, manager_name,
       CASE WHEN grouping(department_name) = 1 THEN 'total' WHEN grouping(manager_name) = 1 THEN 'department' ELSE 'detail' END AS level,
       count(*) AS head_count, CAST(round(sum(salary), 2) AS DECIMAL(20,2)) AS total_salary,
       CAST(CAST((CAST(sum(salary) * 100 AS HUGEINT) * 2 + count(salary)) // (2 * count(salary)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS avg_salary
FROM a
GROUP BY ROLLUP (department_name, manager_name)
