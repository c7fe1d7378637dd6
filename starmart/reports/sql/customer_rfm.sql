WITH customers AS (
    SELECT customer_id, (DATE '2016-01-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2)) AS amount
    FROM bronze_lines WHERE customer_id IS NOT NULL AND order_date < DATE '2016-01-01' GROUP BY ALL
)
SELECT customer_id, recency_days, order_count, amount::DOUBLE AS sales_amount,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
