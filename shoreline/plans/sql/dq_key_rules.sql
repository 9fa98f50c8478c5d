WITH v AS (
  SELECT 'pk_customer' AS rule, CAST(customer_id AS VARCHAR) AS value, count(*) AS occurrences FROM shop_customers GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'pk_line', CAST(order_item_id AS VARCHAR), count(*) FROM order_lines GROUP BY order_item_id HAVING count(*) > 1
  UNION ALL SELECT 'uq_customer_email', upper(rtrim(email)), count(*) FROM shop_customers WHERE email IS NOT NULL GROUP BY upper(rtrim(email)) HAVING count(*) > 1
  UNION ALL SELECT 'uq_staff_email', upper(rtrim(email)), count(*) FROM staff WHERE email IS NOT NULL GROUP BY upper(rtrim(email)) HAVING count(*) > 1
  UNION ALL SELECT 'fk_order_customer', CAST(customer_id AS VARCHAR), count(*) FROM shop_orders o
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id) GROUP BY customer_id
  UNION ALL SELECT 'fk_order_employee', CAST(employee_id AS VARCHAR), count(*) FROM shop_orders o
    WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.employee_id = o.employee_id) GROUP BY employee_id
  UNION ALL SELECT 'fk_line_order', CAST(order_id AS VARCHAR), count(*) FROM order_lines l
    WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) GROUP BY order_id
  UNION ALL SELECT 'fk_line_product', CAST(product_id AS VARCHAR), count(*) FROM order_lines l
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) GROUP BY product_id
  UNION ALL SELECT 'fk_staff_manager', CAST(manager_id AS VARCHAR), count(*) FROM staff s
    WHERE manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff m WHERE m.employee_id = s.manager_id) GROUP BY manager_id
  UNION ALL SELECT 'fk_staff_department', CAST(department_id AS VARCHAR), count(*) FROM staff s
    WHERE department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = s.department_id) GROUP BY department_id)
SELECT * FROM v
