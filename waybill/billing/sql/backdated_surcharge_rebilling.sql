WITH rated AS (
    SELECT *, coalesce((
        SELECT c.fuel_surcharge FROM surcharge_changes c
        WHERE c.region = h.region AND c.fuel_surcharge IS NOT NULL
          AND c.effective_at <= h.shipped_at
        ORDER BY c.effective_at DESC, c.recorded_at DESC, c.change_id DESC LIMIT 1
    ), 0)::DECIMAL(18, 2) AS due, coalesce((
        SELECT c.fuel_surcharge FROM surcharge_changes c
        WHERE c.region = h.region AND c.fuel_surcharge IS NOT NULL
          AND c.effective_at <= h.shipped_at AND c.recorded_at <= h.shipped_at
        ORDER BY c.effective_at DESC, c.recorded_at DESC, c.change_id DESC LIMIT 1
    ), 0)::DECIMAL(18, 2) AS billed
    FROM shipping_history h
)
SELECT account_id, region, count(*) AS rebilled, sum(billed)::DOUBLE AS billed_total,
       sum(due)::DOUBLE AS due_total, sum(due - billed)::DOUBLE AS adjustment
FROM rated WHERE due <> billed GROUP BY account_id, region
