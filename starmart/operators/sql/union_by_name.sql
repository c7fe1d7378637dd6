SELECT * FROM stored_customers
UNION ALL
SELECT DISTINCT customer_id, customer_name, segment, 'Retail', DATE '2016-06-01' FROM bronze_lines
