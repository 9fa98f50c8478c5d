SELECT d.department_name, count(*) AS head_count,
       CAST(CAST((CAST(sum(s.salary) * 100 AS HUGEINT) * 2 + count(s.salary)) // (2 * count(s.salary)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS avg_salary,
       min(s.salary) AS min_salary, max(s.salary) AS max_salary, CAST(sum(s.salary) AS DECIMAL(20,2)) AS total_salary
FROM staff s JOIN departments d USING (department_id)
WHERE s.is_active
GROUP BY d.department_name
HAVING sum(s.salary) > 80000 * count(s.salary)
