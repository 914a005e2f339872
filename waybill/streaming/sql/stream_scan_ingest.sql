SELECT DISTINCT scan_id, package_id, city, status, scanned_at, received_at, note,
       scanned_at::DATE AS scan_day, received_at > scanned_at + INTERVAL 24 HOURS AS is_late
FROM parcel_scans WHERE package_id IS NOT NULL AND scanned_at IS NOT NULL
