WITH numbers AS (
    SELECT batch_id FROM bronze_lines WHERE batch_id >= 0
    UNION
    SELECT batch_id FROM warehouse_fact WHERE batch_id >= 0
)
SELECT lag(batch_id) OVER (ORDER BY batch_id) + 1 AS first_missing, batch_id - 1 AS last_missing,
       batch_id - first_missing AS missing_batches
FROM numbers
QUALIFY missing_batches > 0
