SELECT * FROM stored_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_priority, ship_mode, order_type) = 1
UNION ALL
SELECT order_id, order_priority, ship_mode, 'Standard' AS order_type
FROM bronze_lines l
ANTI JOIN stored_orders s ON s.order_id IS NOT DISTINCT FROM l.order_id
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_priority, ship_mode) = 1
