SELECT DISTINCT customer_id, customer_name, segment,
       'Retail' AS customer_type, DATE '2016-06-01' AS created_date
FROM bronze_lines
