WITH rated AS (
    SELECT *, (
        SELECT c.fuel_surcharge FROM surcharge_changes c
        WHERE c.region = h.region AND c.fuel_surcharge IS NOT NULL
          AND c.effective_at <= h.shipped_at
        ORDER BY c.effective_at DESC, c.recorded_at DESC, c.change_id DESC LIMIT 1
    ) AS fuel_surcharge
    FROM shipping_history h
)
SELECT package_id, region, shipped_at, shipping_cost AS base_rate, fuel_surcharge,
       shipping_cost + fuel_surcharge AS total_invoice
FROM rated
