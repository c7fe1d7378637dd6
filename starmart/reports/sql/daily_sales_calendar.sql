WITH calendar AS (
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS date
    FROM generate_series(DATE '2011-01-01', DATE '2015-12-31', INTERVAL 1 DAY) AS series(day)
), days AS (
    SELECT c.date_key, date, count(f.date_key) AS line_count,
           sum(if(isfinite(sales_amount), sales_amount, 0)::DECIMAL(18, 2)) AS total
    FROM calendar c LEFT JOIN warehouse_fact f ON f.date_key = c.date_key
    GROUP BY ALL
)
SELECT date_key, date, isodow(date) > 5 AS is_weekend, line_count, total::DOUBLE AS sales_amount,
       (sum(total) OVER (ORDER BY date ROWS 6 PRECEDING))::DOUBLE AS sales_7_days
FROM days
