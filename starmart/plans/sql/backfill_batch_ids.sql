WITH batches AS (
    SELECT batch_id, arrival_time, count(*) AS line_count, batch_id IS NULL AND arrival_time IS NOT NULL AS backfilled
    FROM bronze_lines
    GROUP BY batch_id, arrival_time
)
SELECT if(backfilled,
          coalesce(max(batch_id) OVER (), 0) + row_number() OVER (PARTITION BY backfilled ORDER BY arrival_time),
          batch_id) AS batch_id,
       arrival_time, line_count, backfilled
FROM batches
