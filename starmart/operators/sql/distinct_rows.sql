SELECT DISTINCT batch_id, arrival_time FROM bronze_lines
