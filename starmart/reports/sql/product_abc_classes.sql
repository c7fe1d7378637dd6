WITH products AS (
    SELECT product_id, sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2)) AS amount
    FROM bronze_lines WHERE product_id IS NOT NULL GROUP BY ALL HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER w AS sales_rank, sum(amount) OVER w AS so_far, sum(amount) OVER () AS total
    FROM products WINDOW w AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS sales_amount, sales_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
            WHEN (so_far - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
