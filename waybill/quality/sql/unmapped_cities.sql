WITH city_regions AS (
    SELECT city, CASE
        WHEN city IN (SELECT city FROM region_members WHERE region = 'EU_WEST') THEN 'EU_WEST'
        WHEN city IN (SELECT city FROM region_members WHERE region = 'EU_SOUTH') THEN 'EU_SOUTH'
        ELSE 'EU_NORTH' END AS region
    FROM (SELECT city FROM city_list
          UNION SELECT city FROM region_members WHERE region IN ('EU_WEST', 'EU_SOUTH'))
    WHERE city IS NOT NULL
), mentions AS (
    SELECT 'origin' AS city_role, origin_city AS city, package_id FROM shipping_history
    UNION ALL SELECT 'destination', destination_city, package_id FROM shipping_history
)
SELECT city_role, city, count(*) AS shipments, min(package_id) AS first_package_id
FROM mentions ANTI JOIN city_regions USING (city) GROUP BY city_role, city
