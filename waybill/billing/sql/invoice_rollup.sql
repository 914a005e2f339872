WITH billable AS (
    SELECT h.*, shipping_cost::DECIMAL(18, 2) AS base, fuel_surcharge::DECIMAL(18, 2) AS surcharge
    FROM shipping_history h JOIN fuel_index USING (region)
    WHERE shipping_cost IS NOT NULL AND fuel_surcharge IS NOT NULL
)
SELECT (3 - grouping(region) - grouping(destination_city) - grouping(status))::INTEGER AS depth,
       region, destination_city, status, count(*) AS parcels, sum(base)::DOUBLE AS base_total,
       sum(surcharge)::DOUBLE AS surcharge_total, sum(base + surcharge)::DOUBLE AS invoice_total
FROM billable GROUP BY ROLLUP (region, destination_city, status) HAVING count(*) > 0
