WITH months AS (
    SELECT market, date_trunc('month', order_date) AS start, sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2)) AS total
    FROM bronze_lines WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.market, strftime(m.start, '%Y%m')::INT AS order_month, m.total::DOUBLE AS sales_amount,
       (sum(m.total) OVER (PARTITION BY m.market, year(m.start) ORDER BY m.start))::DOUBLE AS year_to_date,
       p.total::DOUBLE AS prior_year_sales,
       if(p.total > 0, (m.total - p.total)::DOUBLE / p.total::DOUBLE, NULL) AS growth
FROM months m
LEFT JOIN months p ON m.market IS NOT DISTINCT FROM p.market AND p.start = m.start - INTERVAL 1 YEAR
