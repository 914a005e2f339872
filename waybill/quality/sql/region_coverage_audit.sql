WITH assigned AS (
    SELECT city FROM region_members WHERE region IN ('EU_WEST', 'EU_SOUTH') AND city IS NOT NULL
), gaps AS (
    SELECT city, 'unlisted' AS finding FROM (FROM assigned EXCEPT FROM city_list)
    UNION ALL SELECT city, 'defaulted' FROM (FROM city_list EXCEPT FROM assigned)
)
SELECT *, (SELECT count(*) FROM shipping_history WHERE destination_city = city) AS shipments
FROM gaps
