SELECT order_id, customer_id, product_id, city, state, country, strftime(order_date, '%Y%m%d')::INT AS date_key,
       sales AS sales_amount, quantity, profit AS profit_amount, discount AS discount_rate, shipping_cost,
       batch_id, arrival_time
FROM bronze_lines
