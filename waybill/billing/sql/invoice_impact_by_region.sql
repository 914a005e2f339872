WITH lines AS (
    SELECT region, shipping_cost::DECIMAL(18, 2) AS base,
           fuel_surcharge::DECIMAL(18, 2) AS surcharge
    FROM shipping_history JOIN fuel_index USING (region)
)
SELECT region, count(*) AS parcels, sum(base)::DOUBLE AS base_total,
       sum(surcharge)::DOUBLE AS surcharge_total, sum(base + surcharge)::DOUBLE AS invoice_total
FROM lines GROUP BY region
