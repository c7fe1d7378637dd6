WITH days AS (
    SELECT customer_id, order_date, customer_name, segment
    FROM bronze_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY customer_name, segment) = 1
), changes AS (
    SELECT * FROM days
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
    QUALIFY row_number() OVER w = 1
         OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
         OR segment IS DISTINCT FROM lag(segment) OVER w
)
SELECT customer_id, (row_number() OVER by_day)::INT AS version_no, customer_name, segment,
       order_date AS valid_from, lead(order_date) OVER by_day AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY customer_id ORDER BY order_date)
