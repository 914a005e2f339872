WITH RECURSIVE links AS (
    SELECT origin_city AS src, destination_city AS dst FROM shipping_history
    WHERE origin_city <> destination_city
      AND origin_city IN (SELECT city FROM city_list)
      AND destination_city IN (SELECT city FROM city_list)
), neighbours AS (
    SELECT src, dst FROM links UNION SELECT dst, src FROM links
), reach (network, city) AS (
    SELECT city, city FROM city_list WHERE city NOT IN (SELECT src FROM neighbours WHERE dst < src)
    UNION SELECT network, dst FROM reach JOIN neighbours ON src = city
), members AS (
    SELECT city, min(network) AS network, (SELECT count(*) FROM links WHERE src = city) AS sent
    FROM reach GROUP BY city
)
SELECT city, network, count(*) OVER (PARTITION BY network) AS network_cities,
       (sum(sent) OVER (PARTITION BY network))::BIGINT AS network_shipments
FROM members
