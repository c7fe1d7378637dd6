WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, sub_category FROM bronze_lines WHERE order_id IS NOT NULL AND sub_category IS NOT NULL
), subsets(order_id, members) AS (
    SELECT order_id, [sub_category] FROM items
    UNION ALL
    SELECT order_id, list_append(members, sub_category)
    FROM subsets JOIN items USING (order_id)
    WHERE sub_category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, sub_category) * 200 >= (SELECT count(DISTINCT order_id) FROM items)
        AND count(*) OVER (PARTITION BY members, sub_category) >= 3
)
SELECT members AS sub_categories, len(members)::INT AS set_size, count(*) AS order_count,
       count(*) / (SELECT count(DISTINCT order_id) FROM items) AS support
FROM subsets
GROUP BY members
HAVING count(*) >= 3 AND count(*) * 200 >= (SELECT count(DISTINCT order_id) FROM items)
