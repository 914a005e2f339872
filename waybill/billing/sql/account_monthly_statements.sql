WITH billable AS (
    SELECT h.*, shipping_cost::DECIMAL(18, 2) AS base, fuel_surcharge::DECIMAL(18, 2) AS surcharge
    FROM shipping_history h JOIN fuel_index USING (region)
    WHERE shipping_cost IS NOT NULL AND fuel_surcharge IS NOT NULL
)
SELECT account_id, date_trunc('month', shipped_at)::DATE AS ship_month, count(*) AS parcels,
       sum(base)::DOUBLE AS base_total, sum(surcharge)::DOUBLE AS surcharge_total,
       sum(base + surcharge)::DOUBLE AS invoice_total,
       (sum(sum(base + surcharge)) OVER (PARTITION BY account_id ORDER BY ship_month))::DOUBLE
           AS running_total
FROM billable WHERE account_id IS NOT NULL AND shipped_at IS NOT NULL
GROUP BY account_id, ship_month
