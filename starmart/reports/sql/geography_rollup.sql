WITH places AS (SELECT city, state, country, min(region) AS region FROM stored_locations GROUP BY ALL)
SELECT (4 - bit_count(grouping(p.region, f.country, f.state, f.city)))::INT AS depth,
       p.region, f.country, f.state, f.city, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(if(isfinite(sales_amount), sales_amount, 0)::DECIMAL(18, 2)), 0)::DOUBLE AS sales_amount,
       coalesce(sum(if(isfinite(profit_amount), profit_amount, 0)::DECIMAL(18, 2)), 0)::DOUBLE AS profit_amount
FROM warehouse_fact f
LEFT JOIN places p ON (f.city, f.state, f.country) IS NOT DISTINCT FROM (p.city, p.state, p.country)
GROUP BY ROLLUP (p.region, f.country, f.state, f.city)
