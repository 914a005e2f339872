WITH billable AS (
    SELECT h.*, shipping_cost::DECIMAL(18, 2) AS base, fuel_surcharge::DECIMAL(18, 2) AS surcharge
    FROM shipping_history h JOIN fuel_index USING (region)
    WHERE shipping_cost IS NOT NULL AND fuel_surcharge IS NOT NULL
), changed AS (
    SELECT *, unnest([-20, 0, 10, 25, 50]) AS change_pct FROM billable
)
SELECT change_pct, region, count(*) AS parcels,
       sum(base + surcharge * (1 + change_pct * 0.01))::DOUBLE AS invoice_total,
       sum(surcharge * change_pct * 0.01)::DOUBLE AS change_total,
       change_total / nullif(sum(base + surcharge), 0)::DOUBLE AS change_share
FROM changed GROUP BY change_pct, region
