SELECT * FROM stored_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_priority, ship_mode, order_type) = 1
