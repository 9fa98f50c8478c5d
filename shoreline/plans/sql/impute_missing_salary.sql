WITH m AS (SELECT sum(salary) AS t, count(salary) AS n FROM staff)
SELECT s.employee_id,
       CAST(coalesce(s.salary, CAST((CAST(m.t * 100 AS HUGEINT) * 2 + m.n) // (2 * m.n) AS DECIMAL(18,0)) * 0.01) AS DECIMAL(10,2)) AS salary_filled,
       s.salary IS NULL AS imputed
FROM staff s, m
