WITH customers AS (
    SELECT * FROM stored_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_name, segment) = 1
), products AS (
    SELECT * FROM stored_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, category, sub_category) = 1
)
SELECT ['both', 'segment', 'category', 'total'][grouping(segment, category) + 1] AS grain, segment, category,
       count(*) AS line_count, count(DISTINCT f.customer_id) AS customer_count,
       coalesce(sum(if(isfinite(sales_amount), sales_amount, 0)::DECIMAL(18, 2)), 0)::DOUBLE AS sales_amount,
       coalesce(sum(if(isfinite(profit_amount), profit_amount, 0)::DECIMAL(18, 2)), 0)::DOUBLE AS profit_amount
FROM warehouse_fact f
LEFT JOIN customers c ON f.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN products p ON f.product_id IS NOT DISTINCT FROM p.product_id
GROUP BY CUBE (segment, category)
