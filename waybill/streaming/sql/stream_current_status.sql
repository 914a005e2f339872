WITH scans AS (
    SELECT DISTINCT * FROM parcel_scans WHERE package_id IS NOT NULL AND scanned_at IS NOT NULL
)
SELECT package_id, status, city, scanned_at, count(*) OVER (PARTITION BY package_id) AS scans,
       count(*) FILTER (status = 'Delayed') OVER (PARTITION BY package_id) AS delayed_scans
FROM scans WHERE status IN ('Delivered', 'In-Transit', 'Delayed')
QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY scanned_at DESC, scan_id DESC) = 1
