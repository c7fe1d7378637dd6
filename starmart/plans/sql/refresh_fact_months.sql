SELECT strftime(order_date, '%Y%m')::INT AS order_month,
       count(*) FILTER (arrival_time IS NULL OR arrival_time < TIMESTAMPTZ '2015-10-01 00:00:00+00') AS rows_before,
       count(*) AS rows_after,
       rows_after > rows_before AS touched,
       sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2))::DOUBLE AS sales_amount
FROM bronze_lines
GROUP BY 1
