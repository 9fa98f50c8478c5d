WITH a AS (SELECT s.*, d.department_name FROM staff s JOIN departments d USING (department_id) WHERE s.is_active),
g AS (SELECT department_id, sum(salary) AS t, count(salary) AS n, max(salary) AS dept_max FROM a GROUP BY department_id),
j AS (SELECT a.*, g.dept_max,
             CAST(CAST((CAST(g.t * 100 AS HUGEINT) * 2 + g.n) // (2 * g.n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS dept_avg
      FROM a JOIN g USING (department_id))
SELECT department_name, employee_id, first_name || ' ' || last_name AS full_name, salary,
       CAST(rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) AS INTEGER) AS salary_rank,
       CAST(dense_rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) AS INTEGER) AS dense_rank,
       CAST(row_number() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST, employee_id) AS INTEGER) AS row_num,
       dept_avg, dept_max, CAST(salary - dept_avg AS DECIMAL(14,2)) AS vs_avg
FROM j
