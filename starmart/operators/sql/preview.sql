SELECT * FROM warehouse_fact
ORDER BY arrival_time, order_id, customer_id, product_id, city, state, country, date_key, sales_amount, quantity,
         profit_amount, discount_rate, shipping_cost, batch_id
LIMIT 5
