WITH products AS (
    SELECT product_id, replace(category, ' ', '_') AS product_category_code FROM bronze_lines
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, category, sub_category) = 1
)
SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, product_category_code,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2))::DOUBLE AS sales_amount,
       sum(if(isfinite(profit), profit, 0)::DECIMAL(18, 2))::DOUBLE AS profit_amount
FROM bronze_lines l JOIN products p ON l.product_id IS NOT DISTINCT FROM p.product_id
GROUP BY 1, 2, 3
