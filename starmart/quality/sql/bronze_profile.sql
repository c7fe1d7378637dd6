SELECT * FROM (
    SELECT 'order_id', 1, 'string', count(*), count(*) - count(order_id),
           count(DISTINCT order_id) FROM bronze_lines
    UNION ALL
    SELECT 'order_date', 2, 'date', count(*), count(*) - count(order_date),
           count(DISTINCT order_date) FROM bronze_lines
    UNION ALL
    SELECT 'customer_id', 3, 'string', count(*), count(*) - count(customer_id),
           count(DISTINCT customer_id) FROM bronze_lines
    UNION ALL
    SELECT 'customer_name', 4, 'string', count(*), count(*) - count(customer_name),
           count(DISTINCT customer_name) FROM bronze_lines
    UNION ALL
    SELECT 'product_id', 5, 'string', count(*), count(*) - count(product_id),
           count(DISTINCT product_id) FROM bronze_lines
    UNION ALL
    SELECT 'product_name', 6, 'string', count(*), count(*) - count(product_name),
           count(DISTINCT product_name) FROM bronze_lines
    UNION ALL
    SELECT 'sales', 7, 'double', count(*), count(*) - count(sales),
           count(DISTINCT sales) FROM bronze_lines
    UNION ALL
    SELECT 'quantity', 8, 'int', count(*), count(*) - count(quantity),
           count(DISTINCT quantity) FROM bronze_lines
    UNION ALL
    SELECT 'profit', 9, 'double', count(*), count(*) - count(profit),
           count(DISTINCT profit) FROM bronze_lines
    UNION ALL
    SELECT 'discount', 10, 'double', count(*), count(*) - count(discount),
           count(DISTINCT discount) FROM bronze_lines
    UNION ALL
    SELECT 'shipping_cost', 11, 'double', count(*), count(*) - count(shipping_cost),
           count(DISTINCT shipping_cost) FROM bronze_lines
    UNION ALL
    SELECT 'category', 12, 'string', count(*), count(*) - count(category),
           count(DISTINCT category) FROM bronze_lines
    UNION ALL
    SELECT 'sub_category', 13, 'string', count(*), count(*) - count(sub_category),
           count(DISTINCT sub_category) FROM bronze_lines
    UNION ALL
    SELECT 'city', 14, 'string', count(*), count(*) - count(city),
           count(DISTINCT city) FROM bronze_lines
    UNION ALL
    SELECT 'state', 15, 'string', count(*), count(*) - count(state),
           count(DISTINCT state) FROM bronze_lines
    UNION ALL
    SELECT 'country', 16, 'string', count(*), count(*) - count(country),
           count(DISTINCT country) FROM bronze_lines
    UNION ALL
    SELECT 'region', 17, 'string', count(*), count(*) - count(region),
           count(DISTINCT region) FROM bronze_lines
    UNION ALL
    SELECT 'segment', 18, 'string', count(*), count(*) - count(segment),
           count(DISTINCT segment) FROM bronze_lines
    UNION ALL
    SELECT 'order_priority', 19, 'string', count(*), count(*) - count(order_priority),
           count(DISTINCT order_priority) FROM bronze_lines
    UNION ALL
    SELECT 'ship_mode', 20, 'string', count(*), count(*) - count(ship_mode),
           count(DISTINCT ship_mode) FROM bronze_lines
    UNION ALL
    SELECT 'year', 21, 'int', count(*), count(*) - count(year),
           count(DISTINCT year) FROM bronze_lines
    UNION ALL
    SELECT 'market', 22, 'string', count(*), count(*) - count(market),
           count(DISTINCT market) FROM bronze_lines
    UNION ALL
    SELECT 'batch_id', 23, 'bigint', count(*), count(*) - count(batch_id),
           count(DISTINCT batch_id) FROM bronze_lines
    UNION ALL
    SELECT 'arrival_time', 24, 'timestamp', count(*), count(*) - count(arrival_time),
           count(DISTINCT arrival_time) FROM bronze_lines
    UNION ALL
    SELECT 'simulated_customer_group', 25, 'string', count(*), count(*) - count(simulated_customer_group),
           count(DISTINCT simulated_customer_group) FROM bronze_lines
    UNION ALL
    SELECT 'event_time', 26, 'string', count(*), count(*) - count(event_time),
           count(DISTINCT event_time) FROM bronze_lines
) AS profile(column_name, column_no, data_type, row_count, null_count, distinct_count)
