SELECT s.employee_id, s.department_id,
       CAST(CASE WHEN s.department_id IN (SELECT department_id FROM departments WHERE department_name = 'Engineering')
                      AND s.salary >= 95000 THEN round(s.salary * 1.10, 2) ELSE s.salary END AS DECIMAL(10,2)) AS salary
FROM staff s
