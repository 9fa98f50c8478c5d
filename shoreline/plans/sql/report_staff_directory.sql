SELECT s.employee_id, s.first_name || ' ' || s.last_name AS full_name, s.email, s.phone, s.hire_date,
       d.department_name, d.location
FROM staff s JOIN departments d USING (department_id)
WHERE s.is_active
