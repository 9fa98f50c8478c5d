WITH q AS (SELECT customer_id FROM shop_orders WHERE lower(trim(status)) = 'delivered' GROUP BY customer_id HAVING count(*) >= 3)
SELECT c.customer_id, c.first_name, c.last_name,
       CASE WHEN lower(trim(c.loyalty_tier)) = 'silver' AND c.customer_id IN (SELECT customer_id FROM q) THEN 'Gold'
            ELSE c.loyalty_tier END AS loyalty_tier,
       c.is_active
FROM shop_customers c
