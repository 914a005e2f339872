WITH city_regions AS (
    SELECT city, CASE
        WHEN city IN (SELECT city FROM region_members WHERE region = 'EU_WEST') THEN 'EU_WEST'
        WHEN city IN (SELECT city FROM region_members WHERE region = 'EU_SOUTH') THEN 'EU_SOUTH'
        ELSE 'EU_NORTH' END AS region
    FROM (SELECT city FROM city_list
          UNION SELECT city FROM region_members WHERE region IN ('EU_WEST', 'EU_SOUTH'))
    WHERE city IS NOT NULL
), weighed AS (
    SELECT i.*, r.region, round_even(weight_g::DOUBLE / 10, 0) AS decagrams
    FROM parcel_intake i JOIN city_regions r ON r.city = i.destination_city
), priced AS (
    SELECT printf('PKG-%06d', parcel_no) AS package_id, origin_city, destination_city, region,
           status, decagrams / 100 AS weight_kg,
           round_even((45000 + 85 * decagrams + 100 * extra_cents::BIGINT) / 100, 0) / 100
               AS shipping_cost
    FROM weighed
)
SELECT * FROM priced
