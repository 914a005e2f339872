WITH prevailing AS (
    SELECT * FROM surcharge_changes WHERE region IS NOT NULL AND fuel_surcharge IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region ORDER BY effective_at DESC, recorded_at DESC, change_id DESC) = 1
)
SELECT region, effective_at, fuel_surcharge, count(shipping_cost) AS parcels,
       coalesce(sum((shipping_cost + fuel_surcharge)::DECIMAL(18, 2)), 0)::DOUBLE AS invoice_total
FROM prevailing LEFT JOIN shipping_history USING (region)
GROUP BY region, effective_at, fuel_surcharge
