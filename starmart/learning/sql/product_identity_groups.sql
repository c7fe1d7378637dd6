WITH RECURSIVE listings AS (
    SELECT product_id, product_name FROM bronze_lines WHERE product_id IS NOT NULL
    UNION
    SELECT product_id, product_name FROM stored_products WHERE product_id IS NOT NULL
), links AS (
    SELECT a.product_id AS a, b.product_id AS b
    FROM listings a JOIN listings b USING (product_name)
    WHERE trim(product_name, ' ') <> ''
), reach(product_id, other) AS (
    SELECT DISTINCT product_id, product_id FROM listings
    UNION
    SELECT product_id, b FROM reach JOIN links ON other = a
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
