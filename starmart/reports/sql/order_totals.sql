SELECT order_id, min(order_date) AS order_date, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2))::DOUBLE AS sales_amount,
       sum(if(isfinite(profit), profit, 0)::DECIMAL(18, 2))::DOUBLE AS profit_amount,
       sum(if(isfinite(shipping_cost), shipping_cost, 0)::DECIMAL(18, 2))::DOUBLE AS shipping_cost,
       count(DISTINCT product_id) AS product_count, count(DISTINCT ship_mode) AS ship_mode_count
FROM bronze_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
