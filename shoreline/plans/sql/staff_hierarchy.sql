WITH RECURSIVE h AS (
  SELECT employee_id, manager_id, department_id, 0 AS level, first_name || ' ' || last_name AS full_name,
         first_name || ' ' || last_name AS hierarchy_path
  FROM staff WHERE manager_id IS NULL
  UNION ALL
  SELECT s.employee_id, s.manager_id, s.department_id, h.level + 1, s.first_name || ' ' || s.last_name,
         h.hierarchy_path || ' > ' || s.first_name || ' ' || s.last_name
  FROM staff s JOIN h ON s.manager_id = h.employee_id)
SELECT employee_id, manager_id, department_id, CAST(level AS INTEGER) AS level,
       repeat(' ', 4 * level) || full_name AS org_chart, hierarchy_path
FROM h
