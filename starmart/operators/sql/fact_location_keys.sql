WITH places AS (
    SELECT * FROM stored_locations
    QUALIFY row_number() OVER (PARTITION BY city, state, country ORDER BY region, location_key) = 1
)
SELECT f.*, location_key
FROM warehouse_fact f
LEFT JOIN places p ON (f.city, f.state, f.country) IS NOT DISTINCT FROM (p.city, p.state, p.country)
