WITH timed AS (
    SELECT *, arrival_time >= '2015-07-01 00:00:00+00' AND arrival_time < '2015-10-01 00:00:00+00' AS in_period
    FROM bronze_lines
), lines AS (
    SELECT *, coalesce(in_period OR batch_id IN (SELECT batch_id FROM timed WHERE in_period), false) AS withdrawn
    FROM timed
), mentions (dimension, member, state, country, description, withdrawn) AS (
    SELECT 'location', city, state, country, [region], withdrawn FROM lines
    UNION ALL SELECT 'customer', customer_id, NULL, NULL, [customer_name, segment], withdrawn FROM lines
    UNION ALL SELECT 'product', product_id, NULL, NULL, [product_name, category, sub_category], withdrawn FROM lines
    UNION ALL SELECT 'order', order_id, NULL, NULL, [order_priority, ship_mode], withdrawn FROM lines
), members AS (
    SELECT dimension, member, state, country,
           first(description ORDER BY description[1], description[2], description[3]) AS earlier,
           first(description ORDER BY description[1], description[2], description[3]) FILTER (NOT withdrawn) AS later,
           count(*) FILTER (withdrawn) AS facts_removed,
           count(*) FILTER (NOT withdrawn) AS facts_left
    FROM mentions
    GROUP BY ALL
)
SELECT dimension, member, state, country,
       CASE WHEN facts_left = 0 THEN 'removed' WHEN earlier IS DISTINCT FROM later THEN 'changed' ELSE 'kept' END AS action,
       later AS description, facts_removed, facts_left
FROM members
WHERE facts_removed > 0
