WITH days AS (
    SELECT unnest(generate_series(make_date(least(2011, min(year(order_date))), 1, 1),
                                  make_date(greatest(2015, max(year(order_date))), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS date
    FROM bronze_lines
)
SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, year(date)::INT AS year, month(date)::INT AS month,
       day(date)::INT AS day, dayname(date) AS day_name, (dayofweek(date) + 1)::INT AS day_of_week,
       weekofyear(date)::INT AS week_of_year, quarter(date)::INT AS quarter, isodow(date) > 5 AS is_weekend
FROM days
