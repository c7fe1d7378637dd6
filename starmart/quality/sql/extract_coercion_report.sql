WITH cells AS (
    SELECT measure, coalesce(trim(text, ' '), '') AS trimmed,
           if(regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'),
              try_cast(text AS DOUBLE), NULL) AS number
    FROM source_extract UNPIVOT INCLUDE NULLS (text FOR measure IN (sales, quantity, profit, discount, shipping_cost))
)
SELECT measure,
       count(*) FILTER (trimmed = '') AS missing_count,
       count(*) FILTER (trimmed <> '' AND isfinite(number) IS NOT TRUE) AS junk_count,
       count(*) FILTER (number = 0) AS zero_count,
       count(*) FILTER (isfinite(number) AND number <> 0) AS nonzero_count
FROM unnest(['sales', 'quantity', 'profit', 'discount', 'shipping_cost']) AS measures(measure)
LEFT JOIN cells USING (measure)
GROUP BY measure
