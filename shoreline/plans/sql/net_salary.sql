SELECT employee_id, salary,
       CAST(salary * CASE WHEN salary >= 90000 THEN 0.70 ELSE 0.78 END AS DOUBLE) AS net_salary,
       CAST(round(salary * 1.157625, 2) AS DOUBLE) AS salary_3yr
FROM staff
