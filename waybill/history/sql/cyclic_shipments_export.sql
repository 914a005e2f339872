SELECT 'PKG-' || i AS package_id, ['EU_NORTH', 'EU_SOUTH', 'EU_WEST'][i % 3 + 1] AS region,
       10 + i % 50 AS shipping_cost
FROM (SELECT row_number() OVER () - 1 AS i FROM legacy_shipments)
