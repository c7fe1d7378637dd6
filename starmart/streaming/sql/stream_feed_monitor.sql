SELECT date_trunc('hour', arrival_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS line_count, count(DISTINCT batch_id) AS batch_count,
       count(*) FILTER (order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR product_id IS NULL)
           AS keyless_lines
FROM bronze_lines
WHERE arrival_time IS NOT NULL
GROUP BY 1
