SELECT row_no, written, moment::DATE AS order_date, moment AT TIME ZONE 'UTC' AS order_time
FROM (
    SELECT row_no, order_date AS written,
           if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.]\d{1,6})?)?')
              AND order_date >= '0001', try_cast(order_date AS TIMESTAMP), NULL) AS moment
    FROM source_extract
)
