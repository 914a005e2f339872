WITH city_regions AS (
    SELECT city, CASE
        WHEN city IN (SELECT city FROM region_members WHERE region = 'EU_WEST') THEN 'EU_WEST'
        WHEN city IN (SELECT city FROM region_members WHERE region = 'EU_SOUTH') THEN 'EU_SOUTH'
        ELSE 'EU_NORTH' END AS region
    FROM (SELECT city FROM city_list
          UNION SELECT city FROM region_members WHERE region IN ('EU_WEST', 'EU_SOUTH'))
    WHERE city IS NOT NULL
), rates AS (
    SELECT region, sum(fuel_surcharge::DECIMAL(18, 2)) AS amount FROM fuel_index GROUP BY region
), rated AS (
    SELECT account_id, coalesce((SELECT amount FROM rates WHERE region = h.region), 0) AS billed,
           coalesce((SELECT amount FROM rates WHERE region = r.region), 0) AS due
    FROM shipping_history h JOIN city_regions r ON r.city = h.destination_city
    WHERE h.region IS DISTINCT FROM r.region AND shipping_cost IS NOT NULL
)
SELECT account_id, count(*) AS rebilled, sum(billed)::DOUBLE AS billed_total,
       sum(due)::DOUBLE AS due_total, sum(due - billed)::DOUBLE AS adjustment
FROM rated GROUP BY account_id
