WITH described(dimension, member, state, country, description) AS (
    SELECT 'customer', customer_id, NULL, NULL, [customer_name, segment] FROM bronze_lines
    UNION ALL
    SELECT 'product', product_id, NULL, NULL, [product_name, category, sub_category] FROM bronze_lines
    UNION ALL
    SELECT 'location', city, state, country, [region] FROM bronze_lines
    UNION ALL
    SELECT 'order', order_id, NULL, NULL, [order_priority, ship_mode] FROM bronze_lines
)
SELECT dimension, member, state, country, count(DISTINCT description) AS description_count, count(*) AS line_count
FROM described
GROUP BY ALL
HAVING description_count > 1
