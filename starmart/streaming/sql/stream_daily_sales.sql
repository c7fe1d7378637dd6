SELECT order_date, market, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2))::DOUBLE AS sales_amount,
       sum(if(isfinite(profit), profit, 0)::DECIMAL(18, 2))::DOUBLE AS profit_amount
FROM bronze_lines
GROUP BY ALL
