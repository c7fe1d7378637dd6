WITH lines AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM bronze_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), active AS (
    SELECT strftime(first_date, '%Y%m')::INT AS cohort_month,
           date_diff('month', first_date, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM lines GROUP BY ALL
)
SELECT a.*, c.active_customers AS cohort_size, a.active_customers / c.active_customers AS retention
FROM active a JOIN active c ON c.cohort_month = a.cohort_month AND c.months_since = 0
