WITH days AS (
    SELECT customer_id, strftime(order_date, '%Y%m%d')::INT AS date_key, customer_name, segment
    FROM bronze_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY customer_name, segment) = 1
), changes AS (
    SELECT * FROM days
    QUALIFY [customer_name, segment]
            IS DISTINCT FROM lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY date_key)
), versions AS (
    SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY date_key))::INT AS version_no FROM changes
)
SELECT f.*, version_no, customer_name, segment
FROM warehouse_fact f
ASOF LEFT JOIN versions v ON f.customer_id = v.customer_id AND f.date_key >= v.date_key
