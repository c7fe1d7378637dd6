WITH held AS (
    SELECT product_id, [product_name, category, sub_category] AS description FROM stored_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, category, sub_category) = 1
), newest AS (
    SELECT product_id, [product_name, category, sub_category] AS description FROM bronze_lines
    QUALIFY row_number() OVER (PARTITION BY product_id
                               ORDER BY arrival_time DESC NULLS LAST, product_name, category, sub_category) = 1
), merged AS (
    SELECT coalesce(n.product_id, h.product_id) AS product_id, coalesce(n.description, h.description) AS result,
           CASE WHEN h.description IS NULL THEN 'inserted'
                WHEN result IS DISTINCT FROM h.description THEN 'updated' ELSE 'kept' END AS action
    FROM held h FULL JOIN newest n ON h.product_id IS NOT DISTINCT FROM n.product_id
)
SELECT product_id, result[1] AS product_name, result[2] AS category, result[3] AS sub_category,
       replace(result[2], ' ', '_') AS product_category_code, action
FROM merged
