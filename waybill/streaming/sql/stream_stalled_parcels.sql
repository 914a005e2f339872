WITH scans AS (
    SELECT DISTINCT * FROM parcel_scans WHERE package_id IS NOT NULL AND scanned_at IS NOT NULL
)
SELECT scan_id, package_id, city, scanned_at AS silent_from,
       lead(scanned_at) OVER parcel AS resumed_at
FROM scans
WINDOW parcel AS (PARTITION BY package_id ORDER BY scanned_at, scan_id)
QUALIFY count(*) FILTER (status = 'Delivered') OVER parcel = 0
    AND coalesce(resumed_at, (SELECT max(received_at) FROM parcel_scans))
        > scanned_at + INTERVAL 48 HOURS
