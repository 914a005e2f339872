SELECT h.package_id, shipped_at, min(scanned_at) AS delivered_at, count(scanned_at) > 0 AS on_time
FROM shipping_history h
LEFT JOIN (SELECT * FROM parcel_scans WHERE status = 'Delivered') s
    ON s.package_id = h.package_id
    AND scanned_at BETWEEN shipped_at AND shipped_at + INTERVAL 72 HOURS
WHERE shipped_at IS NOT NULL GROUP BY h.package_id, shipped_at
