WITH rated AS (
    SELECT *, (
        SELECT c.fuel_surcharge FROM surcharge_changes c
        WHERE c.region = h.region AND c.fuel_surcharge IS NOT NULL
          AND c.effective_at <= h.shipped_at
        ORDER BY c.effective_at DESC, c.recorded_at DESC, c.change_id DESC LIMIT 1
    )::DECIMAL(18, 2) AS rate
    FROM shipping_history h
), months AS (
    SELECT region, date_trunc('month', shipped_at)::DATE AS ship_month, count(*) AS parcels,
           sum(rate) AS total
    FROM rated WHERE rate IS NOT NULL GROUP BY region, ship_month
)
SELECT m.region, m.ship_month, m.parcels, m.total::DOUBLE AS surcharge_total,
       ((m.parcels - e.parcels) * e.total)::DOUBLE / e.parcels AS volume_effect,
       (m.total * e.parcels - e.total * m.parcels)::DOUBLE / e.parcels AS rate_effect
FROM months m
LEFT JOIN months e ON e.region = m.region AND e.ship_month + INTERVAL 1 MONTH = m.ship_month
