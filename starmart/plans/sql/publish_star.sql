WITH replaced(table_name, row_count) AS (
    SELECT 'DIM_DATE', 1826
    UNION ALL SELECT 'DIM_CUSTOMER', count(*) FROM stored_customers
    UNION ALL SELECT 'DIM_PRODUCT', count(*) FROM stored_products
    UNION ALL SELECT 'DIM_LOCATION', count(*) FROM stored_locations
    UNION ALL SELECT 'DIM_ORDER', count(*) FROM stored_orders
)
SELECT table_name, row_count AS gold_rows, row_count AS rows_written, row_count AS warehouse_rows FROM replaced
UNION ALL
SELECT 'FACT_SALES', (SELECT count(*) FROM bronze_lines), count(*), count(*) + (SELECT count(*) FROM warehouse_fact)
FROM bronze_lines l
ANTI JOIN warehouse_fact w
  ON w.batch_id IS NOT DISTINCT FROM l.batch_id AND w.arrival_time IS NOT DISTINCT FROM l.arrival_time
