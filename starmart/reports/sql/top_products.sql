WITH totals AS (
    SELECT market, year(order_date)::INT AS order_year, product_id,
           sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2)) AS sales,
           sum(if(isfinite(profit), profit, 0)::DECIMAL(18, 2)) AS profit
    FROM bronze_lines WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT market, order_year,
       (row_number() OVER (PARTITION BY market, order_year ORDER BY sales DESC, product_id))::INT AS sales_rank,
       product_id, sales::DOUBLE AS sales_amount, profit::DOUBLE AS profit_amount
FROM totals
QUALIFY sales_rank <= 10
