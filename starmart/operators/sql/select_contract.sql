SELECT order_id, order_date, customer_id, customer_name, product_id, product_name, sales, quantity, profit, discount,
       shipping_cost, category, sub_category, city, state, country, region, segment, order_priority, ship_mode,
       year, market
FROM source_extract
