WITH described AS (
    SELECT * FROM stored_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_priority, ship_mode) = 1
), totals AS (
    SELECT order_priority, ship_mode, count(*) AS line_count, count(DISTINCT f.order_id) AS order_count,
           sum(if(isfinite(sales_amount), sales_amount, 0)::DECIMAL(18, 2))::DOUBLE AS sales_amount,
           sum(if(isfinite(shipping_cost), shipping_cost, 0)::DECIMAL(18, 2))::DOUBLE AS shipping_cost
    FROM warehouse_fact f LEFT JOIN described o ON f.order_id IS NOT DISTINCT FROM o.order_id
    GROUP BY ALL
)
SELECT *, if(sales_amount > 0, shipping_cost / sales_amount, NULL) AS shipping_share FROM totals
