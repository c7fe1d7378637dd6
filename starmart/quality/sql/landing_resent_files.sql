SELECT file_name, first_value(file_name) OVER copies AS original_file,
       (epoch_us(modified_at) - epoch_us(first_value(modified_at) OVER copies)) // 1000000 AS delay_seconds
FROM landing_files
WINDOW copies AS (PARTITION BY content ORDER BY modified_at, file_name)
QUALIFY file_name <> original_file
