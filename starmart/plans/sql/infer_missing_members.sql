WITH used (dimension, member, state, country, fact_rows) AS (
    SELECT 'location', city, state, country, count(*) FROM warehouse_fact GROUP BY city, state, country
    UNION ALL SELECT 'customer', customer_id, NULL, NULL, count(*) FROM warehouse_fact GROUP BY customer_id
    UNION ALL SELECT 'product', product_id, NULL, NULL, count(*) FROM warehouse_fact GROUP BY product_id
    UNION ALL SELECT 'order', order_id, NULL, NULL, count(*) FROM warehouse_fact GROUP BY order_id
), known (dimension, member, state, country) AS (
    SELECT 'location', city, state, country FROM stored_locations
    UNION ALL SELECT 'customer', customer_id, NULL, NULL FROM stored_customers
    UNION ALL SELECT 'product', product_id, NULL, NULL FROM stored_products
    UNION ALL SELECT 'order', order_id, NULL, NULL FROM stored_orders
), mentions (dimension, member, state, country, description) AS (
    SELECT 'location', city, state, country, [region] FROM bronze_lines
    UNION ALL SELECT 'customer', customer_id, NULL, NULL, [customer_name, segment] FROM bronze_lines
    UNION ALL SELECT 'product', product_id, NULL, NULL, [product_name, category, sub_category] FROM bronze_lines
    UNION ALL SELECT 'order', order_id, NULL, NULL, [order_priority, ship_mode] FROM bronze_lines
), stacked AS (
    SELECT * FROM used
    UNION ALL BY NAME SELECT *, true AS is_known FROM known
    UNION ALL BY NAME SELECT * FROM mentions
)
SELECT dimension, member, state, country,
       count(description) = 0 AS is_placeholder,
       first(description ORDER BY description[1], description[2], description[3])
           FILTER (description IS NOT NULL) AS description,
       max(fact_rows) AS fact_rows
FROM stacked
GROUP BY dimension, member, state, country
HAVING count(stacked.fact_rows) > 0 AND count(is_known) = 0
