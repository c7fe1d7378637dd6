WITH lines AS (
    SELECT batch_id, arrival_time,
           dense_rank() OVER (ORDER BY order_id, order_date, customer_id, customer_name, product_id, product_name,
                              sales, quantity, profit, discount, shipping_cost, category, sub_category, city, state,
                              country, region, segment, order_priority, ship_mode, year, market) AS line_no
    FROM bronze_lines
), batches AS (
    SELECT batch_id, arrival_time, count(*) AS line_count, list(line_no ORDER BY line_no) AS content
    FROM lines
    GROUP BY batch_id, arrival_time
)
SELECT batch_id, arrival_time, line_count,
       first_value(batch_id) OVER alike AS original_batch_id,
       first_value(arrival_time) OVER alike AS original_arrival_time
FROM batches
WINDOW alike AS (PARTITION BY content ORDER BY arrival_time, batch_id)
QUALIFY row_number() OVER alike > 1
