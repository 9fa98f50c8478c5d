WITH g AS (
  SELECT department_id, avg(CAST(salary AS DOUBLE)) AS m, stddev_samp(CAST(salary AS DOUBLE)) AS sd, count(salary) AS n
  FROM staff GROUP BY department_id)
SELECT s.employee_id, s.department_id, s.salary,
       CASE WHEN s.salary IS NULL OR g.n < 2 OR g.sd = 0 THEN NULL
            ELSE round((CAST(s.salary AS DOUBLE) - g.m) / g.sd, 4) END AS salary_zscore
FROM staff s LEFT JOIN g USING (department_id)
