WITH parcels AS (
    SELECT *, shipped_at + INTERVAL 72 HOURS AS deadline FROM shipping_history
    WHERE account_id IS NOT NULL AND shipped_at IS NOT NULL AND shipping_cost IS NOT NULL
      AND region IN (SELECT region FROM fuel_index WHERE fuel_surcharge IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY package_id ORDER BY shipped_at DESC, shipping_cost DESC, account_id DESC) = 1
), tracked AS (
    SELECT *, (
        SELECT min(scanned_at) FROM parcel_scans s
        WHERE s.package_id = p.package_id AND s.status = 'Delivered' AND scanned_at >= shipped_at
    ) AS delivered_at, (SELECT max(received_at) FROM parcel_scans) AS present
    FROM parcels p
), judged AS (
    SELECT *, delivered_at > deadline AS is_late,
           delivered_at IS NULL AND present > deadline AS is_overdue
    FROM tracked
)
SELECT account_id, date_trunc('month', shipped_at)::DATE AS ship_month, count(*) AS parcels,
       count(*) FILTER (is_late) AS late, count(*) FILTER (is_overdue) AS overdue,
       (sum(greatest(shipping_cost, 0)::DECIMAL(18, 2)) FILTER (is_late OR is_overdue))::DOUBLE
           AS credit_total
FROM judged GROUP BY account_id, ship_month HAVING late + overdue > 0
