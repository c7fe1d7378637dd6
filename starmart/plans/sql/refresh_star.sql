SELECT 'dim_date' AS table_name, 0::BIGINT AS rows_before, 1826::BIGINT AS rows_added, 1826::BIGINT AS rows_after
UNION ALL
SELECT 'fact_sales', 0, count(*), count(*) FROM bronze_lines
UNION ALL
SELECT 'dim_customer',
       (SELECT count(*) FROM stored_customers),
       (SELECT count(*) FROM (SELECT customer_id FROM bronze_lines
                              EXCEPT SELECT customer_id FROM stored_customers)),
       (SELECT count(*) FROM (SELECT customer_id FROM bronze_lines
                              UNION SELECT customer_id FROM stored_customers))
UNION ALL
SELECT 'dim_product',
       (SELECT count(*) FROM stored_products),
       (SELECT count(*) FROM (SELECT product_id FROM bronze_lines
                              EXCEPT SELECT product_id FROM stored_products)),
       (SELECT count(*) FROM (SELECT product_id FROM bronze_lines
                              UNION SELECT product_id FROM stored_products))
UNION ALL
SELECT 'dim_location',
       (SELECT count(*) FROM stored_locations),
       (SELECT count(*) FROM (SELECT city, state, country FROM bronze_lines
                              EXCEPT SELECT city, state, country FROM stored_locations)),
       (SELECT count(*) FROM (SELECT city, state, country FROM bronze_lines
                              UNION SELECT city, state, country FROM stored_locations))
UNION ALL
SELECT 'dim_order',
       (SELECT count(*) FROM stored_orders),
       (SELECT count(*) FROM (SELECT order_id FROM bronze_lines
                              EXCEPT SELECT order_id FROM stored_orders)),
       (SELECT count(*) FROM (SELECT order_id FROM bronze_lines
                              UNION SELECT order_id FROM stored_orders))
