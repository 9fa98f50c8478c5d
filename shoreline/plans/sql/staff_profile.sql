SELECT s.employee_id,
       s.first_name || ' ' || s.last_name || ' [' || d.department_name || '] $' || CAST(CAST(floor(s.salary) AS BIGINT) AS VARCHAR) AS profile
FROM staff s LEFT JOIN departments d USING (department_id)
