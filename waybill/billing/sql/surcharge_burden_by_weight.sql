WITH billable AS (
    SELECT h.*, shipping_cost::DECIMAL(18, 2) AS base, fuel_surcharge::DECIMAL(18, 2) AS surcharge
    FROM shipping_history h JOIN fuel_index USING (region)
    WHERE shipping_cost IS NOT NULL AND fuel_surcharge IS NOT NULL
)
SELECT region,
       CASE WHEN weight_kg BETWEEN 0.25 AND 75 THEN 5 * floor(weight_kg / 5) END::INTEGER
           AS band_kg,
       count(*) AS parcels, avg(base) AS avg_base, avg(base + surcharge) AS avg_invoice,
       sum(surcharge)::DOUBLE / nullif(sum(base + surcharge), 0)::DOUBLE AS surcharge_share
FROM billable GROUP BY region, band_kg
