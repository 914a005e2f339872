SELECT CASE WHEN region IN ('EU_NORTH', 'EU_SOUTH', 'EU_WEST') THEN region
            ELSE 'UNASSIGNED' END AS area,
       count(*) AS row_count, count(DISTINCT package_id) AS parcels,
       sum(shipping_cost::DECIMAL(18, 2))::DOUBLE AS cost_total,
       min(shipped_at) AS first_shipped_at, max(shipped_at) AS last_shipped_at
FROM shipping_history GROUP BY area
