WITH items AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM bronze_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
