WITH g AS (SELECT department_id, sum(salary) AS t, count(salary) AS n FROM staff GROUP BY department_id)
SELECT g.department_id,
       CAST(CAST((CAST(g.t * 100 AS HUGEINT) * 2 + g.n) // (2 * g.n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS dept_mean,
       count(*) FILTER (WHERE s.salary * g.n > g.t) AS above,
       count(*) FILTER (WHERE s.salary * g.n <= g.t) AS at_or_below
FROM staff s JOIN g USING (department_id)
GROUP BY g.department_id, g.t, g.n
