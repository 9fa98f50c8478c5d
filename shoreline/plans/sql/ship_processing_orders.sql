SELECT order_id,
       CASE WHEN lower(trim(status)) = 'processing' AND order_date <= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 3 DAY
            THEN 'Shipped' ELSE status END AS status,
       CASE WHEN lower(trim(status)) = 'processing' AND order_date <= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 3 DAY
            THEN TIMESTAMP '2025-01-01 00:00:00' ELSE ship_date END AS ship_date
FROM shop_orders
