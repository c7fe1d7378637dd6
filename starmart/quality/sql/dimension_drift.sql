WITH lines(dimension, member, state, country, description, order_date) AS (
    SELECT 'customer', customer_id, NULL, NULL, [customer_name, segment], order_date FROM bronze_lines
    UNION ALL
    SELECT 'product', product_id, NULL, NULL, [product_name, category, sub_category], order_date FROM bronze_lines
    UNION ALL
    SELECT 'location', city, state, country, [region], order_date FROM bronze_lines
    UNION ALL
    SELECT 'order', order_id, NULL, NULL, [order_priority, ship_mode], order_date FROM bronze_lines
), held(dimension, member, state, country, description) AS (
    SELECT 'customer', customer_id, NULL, NULL, [customer_name, segment] FROM stored_customers
    UNION ALL
    SELECT 'product', product_id, NULL, NULL, [product_name, category, sub_category] FROM stored_products
    UNION ALL
    SELECT 'location', city, state, country, [region] FROM stored_locations
    UNION ALL
    SELECT 'order', order_id, NULL, NULL, [order_priority, ship_mode] FROM stored_orders
), members AS (
    SELECT [dimension, member, state, country] AS key, list(description) AS descriptions FROM held GROUP BY key
), compared AS (
    SELECT lines.*, len([d FOR d IN descriptions IF d IS NOT DISTINCT FROM description]) = 0 AS differs
    FROM lines JOIN members ON key IS NOT DISTINCT FROM [dimension, member, state, country]
)
SELECT dimension, member, state, country, count(*) AS line_count, count(*) FILTER (differs) AS differing_lines,
       max(order_date) FILTER (differs) AS last_differing_date
FROM compared
GROUP BY ALL
HAVING differing_lines > 0
