SELECT * FROM stored_products
QUALIFY row_number() OVER (PARTITION BY product_id
                           ORDER BY product_name, category, sub_category, product_category_code) = 1
UNION ALL
SELECT product_id, product_name, category, sub_category, replace(category, ' ', '_') AS product_category_code
FROM bronze_lines l
ANTI JOIN stored_products s ON s.product_id IS NOT DISTINCT FROM l.product_id
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, category, sub_category) = 1
