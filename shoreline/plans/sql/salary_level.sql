SELECT employee_id, department_id, salary,
       CASE WHEN salary IS NULL THEN NULL WHEN salary >= 95000 THEN 'Senior' WHEN salary >= 75000 THEN 'Mid'
            ELSE 'Junior' END AS level
FROM staff
