SELECT employee_id, salary,
       CASE WHEN salary IS NULL THEN CAST([] AS DECIMAL(12,2)[])
            ELSE [CAST(round(salary, 2) AS DECIMAL(12,2)), CAST(round(salary * 0.95, 2) AS DECIMAL(12,2)),
                  CAST(round(salary * 0.9025, 2) AS DECIMAL(12,2))] END AS history
FROM staff
