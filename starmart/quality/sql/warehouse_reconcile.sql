WITH lake AS (
    SELECT batch_id, arrival_time, count(*) AS n, sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2)) AS total
    FROM bronze_lines GROUP BY ALL
), warehouse AS (
    SELECT batch_id, arrival_time, count(*) AS n,
           sum(if(isfinite(sales_amount), sales_amount, 0)::DECIMAL(18, 2)) AS total
    FROM warehouse_fact GROUP BY ALL
)
SELECT coalesce(l.batch_id, w.batch_id) AS batch_id, coalesce(l.arrival_time, w.arrival_time) AS arrival_time,
       coalesce(l.n, 0) AS lake_rows, coalesce(w.n, 0) AS warehouse_rows,
       coalesce(l.total, 0)::DOUBLE AS lake_sales, coalesce(w.total, 0)::DOUBLE AS warehouse_sales,
       CASE WHEN w.n IS NULL THEN 'unpublished' WHEN l.n IS NULL THEN 'warehouse_only'
            WHEN w.n < l.n THEN 'short' WHEN w.n > l.n THEN 'surplus'
            WHEN w.total <> l.total THEN 'amount_differs' ELSE 'equal' END AS status
FROM lake l
FULL JOIN warehouse w
  ON l.batch_id IS NOT DISTINCT FROM w.batch_id AND l.arrival_time IS NOT DISTINCT FROM w.arrival_time
