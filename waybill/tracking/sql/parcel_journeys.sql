WITH scans AS (
    SELECT DISTINCT * FROM parcel_scans WHERE package_id IS NOT NULL AND scanned_at IS NOT NULL
), stops AS (
    SELECT * FROM scans WHERE city IS NOT NULL QUALIFY city IS DISTINCT FROM
        lag(city) OVER (PARTITION BY package_id ORDER BY scanned_at, scan_id)
), routes AS (
    SELECT package_id, string_agg(city, ' > ' ORDER BY scanned_at, scan_id) AS route
    FROM stops GROUP BY package_id
)
SELECT package_id, count(*) AS scans, min(scanned_at) AS first_scan_at,
       max(scanned_at) AS last_scan_at, route,
       min(scanned_at) FILTER (status = 'Delivered') AS delivered_at,
       count(*) FILTER (status = 'Delayed') > 0 AS was_delayed
FROM scans LEFT JOIN routes USING (package_id) GROUP BY package_id, route
