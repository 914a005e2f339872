WITH city_regions AS (
    SELECT city, CASE
        WHEN city IN (SELECT city FROM region_members WHERE region = 'EU_WEST') THEN 'EU_WEST'
        WHEN city IN (SELECT city FROM region_members WHERE region = 'EU_SOUTH') THEN 'EU_SOUTH'
        ELSE 'EU_NORTH' END AS region
    FROM (SELECT city FROM city_list
          UNION SELECT city FROM region_members WHERE region IN ('EU_WEST', 'EU_SOUTH'))
    WHERE city IS NOT NULL
)
SELECT city, region, city IN (SELECT city FROM city_list) AS listed FROM city_regions
