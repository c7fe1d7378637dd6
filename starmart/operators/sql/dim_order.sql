SELECT DISTINCT order_id, order_priority, ship_mode,
       'Standard' AS order_type
FROM bronze_lines
