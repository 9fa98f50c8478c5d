SELECT employee_id, salary,
       CASE WHEN salary IS NULL THEN 'Unknown' WHEN salary >= 100000 THEN 'Band A' WHEN salary >= 80000 THEN 'Band B'
            WHEN salary >= 70000 THEN 'Band C' ELSE 'Band D' END AS salary_band
FROM staff
