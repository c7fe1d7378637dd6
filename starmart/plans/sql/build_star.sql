SELECT order_id, customer_id, product_id, city, state, country, strftime(order_date, '%Y%m%d')::INT AS date_key,
       sales AS sales_amount, quantity, profit AS profit_amount, discount AS discount_rate, shipping_cost,
       batch_id, arrival_time,
       if(year(order_date) BETWEEN 2011 AND 2015, dayname(order_date), NULL) AS day_name,
       first_value(l.customer_name) OVER customers AS customer_name,
       first_value(l.segment) OVER customers AS segment,
       first_value(l.product_name) OVER products AS product_name,
       first_value(l.category) OVER products AS category,
       first_value(l.sub_category) OVER products AS sub_category,
       first_value(l.region) OVER places AS region,
       first_value(l.order_priority) OVER orders AS order_priority,
       first_value(l.ship_mode) OVER orders AS ship_mode
FROM bronze_lines l
WINDOW customers AS (PARTITION BY customer_id ORDER BY l.customer_name, l.segment),
       products AS (PARTITION BY product_id ORDER BY l.product_name, l.category, l.sub_category),
       places AS (PARTITION BY city, state, country ORDER BY l.region),
       orders AS (PARTITION BY order_id ORDER BY l.order_priority, l.ship_mode)
