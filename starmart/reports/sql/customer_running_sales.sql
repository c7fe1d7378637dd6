WITH purchases AS (
    SELECT customer_id, order_date, order_id, sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2)) AS amount
    FROM bronze_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, row_number() OVER w AS purchase_no, order_date, order_id, amount::DOUBLE AS sales_amount,
       (order_date - lag(order_date) OVER w)::INT AS days_since_previous, (sum(amount) OVER w)::DOUBLE AS running_sales
FROM purchases
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
