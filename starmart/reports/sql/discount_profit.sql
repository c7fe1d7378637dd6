SELECT sub_category, if(isfinite(discount), discount, 0) AS discount_rate,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2))::DOUBLE AS sales_amount,
       sum(if(isfinite(profit), profit, 0)::DECIMAL(18, 2))::DOUBLE AS profit_amount,
       count(*) FILTER (isfinite(profit) AND profit < 0) AS loss_lines,
       if(sales_amount > 0, profit_amount / sales_amount, NULL) AS margin
FROM bronze_lines
GROUP BY 1, 2
