WITH spellings AS (
    SELECT column_name, spelling, count(*) AS line_count,
           nfc_normalize(lower(trim(regexp_replace(spelling, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '))) AS plain
    FROM bronze_lines UNPIVOT (spelling FOR column_name IN (customer_id, product_id, city, state, country, order_id))
    GROUP BY column_name, spelling
)
SELECT column_name, spelling, line_count,
       first_value(spelling) OVER alike AS usual_spelling,
       first_value(line_count) OVER alike AS usual_line_count
FROM spellings
WINDOW alike AS (PARTITION BY column_name, plain ORDER BY line_count DESC, spelling)
QUALIFY row_number() OVER alike > 1
