WITH facts(dimension, key) AS (
    SELECT 'customer', [customer_id] FROM warehouse_fact
    UNION ALL
    SELECT 'product', [product_id] FROM warehouse_fact
    UNION ALL
    SELECT 'location', [city, state, country] FROM warehouse_fact
    UNION ALL
    SELECT 'order', [order_id] FROM warehouse_fact
    UNION ALL
    SELECT 'date', [date_key::VARCHAR] FROM warehouse_fact
), members(dimension, key) AS (
    SELECT 'customer', [customer_id] FROM stored_customers
    UNION ALL
    SELECT 'product', [product_id] FROM stored_products
    UNION ALL
    SELECT 'location', [city, state, country] FROM stored_locations
    UNION ALL
    SELECT 'order', [order_id] FROM stored_orders
    UNION ALL
    SELECT 'date', [strftime(day, '%Y%m%d')]
    FROM generate_series(DATE '2011-01-01', DATE '2015-12-31', INTERVAL 1 DAY) AS calendar(day)
), matched AS (
    SELECT f.*, coalesce(matches, 0) AS matches
    FROM facts f
    LEFT JOIN (SELECT dimension, key, count(*) AS matches FROM members GROUP BY ALL) m
           ON m.dimension = f.dimension AND m.key IS NOT DISTINCT FROM f.key
)
SELECT dimension, count(matches) AS fact_rows, count(*) FILTER (matches = 0) AS orphan_rows,
       count(DISTINCT key) FILTER (matches = 0) AS orphan_keys, count(*) FILTER (matches > 1) AS ambiguous_rows,
       coalesce(sum(matches), 0)::BIGINT AS joined_rows
FROM unnest(['customer', 'product', 'location', 'order', 'date']) AS dimensions(dimension)
LEFT JOIN matched USING (dimension)
GROUP BY dimension
