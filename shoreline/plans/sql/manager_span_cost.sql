WITH RECURSIVE t AS (
  SELECT employee_id, [employee_id] AS path, is_active, salary FROM staff WHERE manager_id IS NULL
  UNION ALL
  SELECT s.employee_id, list_append(t.path, s.employee_id), s.is_active, s.salary FROM staff s JOIN t ON s.manager_id = t.employee_id),
p AS (
  SELECT path[i] AS employee_id, len(path) - i AS down, is_active, salary
  FROM (SELECT *, unnest(range(1, len(path))) AS i FROM t))
SELECT employee_id, count(*) FILTER (is_active AND down = 1) AS direct_reports, count(*) FILTER (is_active) AS total_reports,
  CAST(coalesce(sum(salary) FILTER (is_active), 0) AS DECIMAL(20,2)) AS total_salary, CAST(max(down) AS INTEGER) AS levels_below
FROM p GROUP BY employee_id
