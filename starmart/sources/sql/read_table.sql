SELECT * FROM bronze_lines
