WITH lags AS (
    SELECT market, (arrival_time AT TIME ZONE 'UTC')::DATE AS arrival_date, arrival_date - order_date AS lag
    FROM bronze_lines
)
SELECT market, strftime(arrival_date, '%Y%m')::INT AS arrival_month, count(*) AS line_count,
       count(*) FILTER (lag > 30) AS late_lines, count(*) FILTER (lag < 0) AS future_lines,
       median(lag)::DOUBLE AS median_lag_days, max(lag)::INT AS max_lag_days
FROM lags
WHERE lag IS NOT NULL
GROUP BY ALL
