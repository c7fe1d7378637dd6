SELECT 'customer' AS dimension, customer_id AS member, count(*) AS line_count, min(arrival_time) AS first_arrival
FROM bronze_lines ANTI JOIN stored_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, count(*), min(arrival_time)
FROM bronze_lines ANTI JOIN stored_products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
