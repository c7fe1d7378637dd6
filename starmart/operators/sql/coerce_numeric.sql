WITH numbers AS (
    SELECT row_no, measure, try_cast(text AS DOUBLE) AS number
    FROM source_extract UNPIVOT (text FOR measure IN (sales, quantity, profit, discount, shipping_cost))
    WHERE regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(number)
), measures AS (
    SELECT row_no,
           coalesce(max(number) FILTER (measure = 'sales'), 0) AS sales,
           coalesce(max(number) FILTER (measure = 'quantity'), 0) AS quantity,
           coalesce(max(number) FILTER (measure = 'profit'), 0) AS profit,
           coalesce(max(number) FILTER (measure = 'discount'), 0) AS discount,
           coalesce(max(number) FILTER (measure = 'shipping_cost'), 0) AS shipping_cost
    FROM source_extract LEFT JOIN numbers USING (row_no)
    GROUP BY row_no
)
SELECT order_id, order_date, customer_id, customer_name, product_id, product_name, m.sales,
       if(m.quantity = trunc(m.quantity), try_cast(m.quantity AS INT), NULL) AS quantity,
       m.profit, m.discount, m.shipping_cost, category, sub_category, city, state, country, region, segment,
       order_priority, ship_mode, year, market
FROM source_extract JOIN measures m USING (row_no)
