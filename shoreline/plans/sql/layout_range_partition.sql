SELECT order_id, order_date,
       CAST(CASE WHEN order_date <= TIMESTAMP '2022-01-01' THEN 1 WHEN order_date <= TIMESTAMP '2023-01-01' THEN 2
                 WHEN order_date <= TIMESTAMP '2024-01-01' THEN 3 ELSE 4 END AS INTEGER) AS partition_no
FROM shop_orders
