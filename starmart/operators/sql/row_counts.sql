SELECT 'source_extract' AS table_name, count(*) AS row_count FROM source_extract
UNION ALL SELECT 'landing_files', count(*) FROM landing_files
UNION ALL SELECT 'bronze_lines', count(*) FROM bronze_lines
UNION ALL SELECT 'dim_customer', count(*) FROM stored_customers
UNION ALL SELECT 'dim_product', count(*) FROM stored_products
UNION ALL SELECT 'dim_location', count(*) FROM stored_locations
UNION ALL SELECT 'dim_order', count(*) FROM stored_orders
UNION ALL SELECT 'warehouse_fact', count(*) FROM warehouse_fact
