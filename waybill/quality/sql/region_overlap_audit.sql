SELECT city, (SELECT count(*) FROM shipping_history WHERE destination_city = city) AS shipments
FROM (SELECT city FROM region_members WHERE region = 'EU_WEST'
      INTERSECT SELECT city FROM region_members WHERE region = 'EU_SOUTH')
WHERE city IS NOT NULL
