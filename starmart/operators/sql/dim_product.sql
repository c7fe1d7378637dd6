SELECT DISTINCT product_id, product_name, category, sub_category,
       replace(category, ' ', '_') AS product_category_code
FROM bronze_lines
