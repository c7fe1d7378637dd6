SELECT *, count(*) OVER line AS copies
FROM bronze_lines
WINDOW line AS (PARTITION BY
       order_id, order_date, customer_id, customer_name, product_id, product_name, sales, quantity, profit, discount,
       shipping_cost, category, sub_category, city, state, country, region, segment, order_priority, ship_mode,
       year, market)
QUALIFY row_number() OVER (line ORDER BY arrival_time, batch_id, event_time, simulated_customer_group) = 1
