WITH h AS (
    SELECT package_id, count(*) AS n, count(*) FILTER (status = 'Delivered') AS delivered,
           count(*) FILTER (status = 'Delayed') AS delayed
    FROM shipping_history GROUP BY package_id
), s AS (
    SELECT package_id, count(DISTINCT scan_id) AS n,
           count(*) FILTER (status = 'Delivered') AS delivered,
           count(*) FILTER (status = 'Delayed') AS delayed
    FROM parcel_scans WHERE package_id IS NOT NULL GROUP BY package_id
)
SELECT package_id, 'no_shipment' AS finding, 0 AS history_rows, n AS scans
FROM s ANTI JOIN h USING (package_id)
UNION ALL SELECT package_id, 'no_scans', n, 0 FROM h ANTI JOIN s USING (package_id)
UNION ALL SELECT package_id, 'delivery_unproven', h.n, s.n FROM h JOIN s USING (package_id)
WHERE h.delivered > 0 AND s.delivered = 0
UNION ALL SELECT package_id, 'delay_unreported', h.n, s.n FROM h JOIN s USING (package_id)
WHERE s.delayed > 0 AND h.delayed = 0
