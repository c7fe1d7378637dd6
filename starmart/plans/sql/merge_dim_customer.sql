SELECT * FROM stored_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_name, segment, customer_type, created_date) = 1
UNION ALL
SELECT customer_id, customer_name, segment, 'Retail' AS customer_type, DATE '2016-06-01' AS created_date
FROM bronze_lines l
ANTI JOIN stored_customers s ON s.customer_id IS NOT DISTINCT FROM l.customer_id
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_name, segment) = 1
