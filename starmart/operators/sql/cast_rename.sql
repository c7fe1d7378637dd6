SELECT sales AS sales_amount, quantity, profit AS profit_amount, discount AS discount_rate, shipping_cost
FROM bronze_lines
