WITH checked AS (
    SELECT arrival_time,
           order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR product_id IS NULL AS missing_key,
           batch_id IS NULL OR arrival_time IS NULL AS missing_batch,
           discount < 0 OR discount > 1 AS discount_out_of_range,
           quantity <> 0 AND sales = 0 AS units_without_sales,
           quantity = 0 AND sales <> 0 AS sales_without_units,
           quantity <> 0 AND sales <> 0 AND (quantity > 0) <> (sales > 0) AS signs_disagree,
           sales > 0 AND profit > sales AS profit_above_sales,
           shipping_cost < 0 AS negative_freight,
           year <> year(order_date) AS booked_in_another_year
    FROM bronze_lines
    UNION ALL BY NAME
    SELECT NULL AS arrival_time
)
SELECT rule, count(*) FILTER (broken) AS line_count, line_count / nullif(count(*) - 1, 0) AS line_share,
       max(arrival_time) FILTER (broken) AS last_arrival
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule IN (* EXCLUDE (arrival_time)))
GROUP BY rule
