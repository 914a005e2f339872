WITH scans AS (
    SELECT DISTINCT * FROM parcel_scans WHERE package_id IS NOT NULL AND scanned_at IS NOT NULL
), parcels AS (
    SELECT first(city ORDER BY scanned_at, scan_id) AS city, min(scanned_at)::DATE AS opens,
           (min(scanned_at) FILTER (status = 'Delivered'))::DATE AS closes
    FROM scans GROUP BY package_id
), days AS (
    SELECT city, opens AS scan_day FROM parcels
    UNION SELECT city, closes FROM parcels WHERE closes IS NOT NULL
)
SELECT d.city, scan_day, count(*) FILTER (opens = scan_day) AS opened,
       count(*) FILTER (closes = scan_day) AS closed,
       count(*) FILTER (closes IS NULL OR closes > scan_day) AS backlog
FROM days d JOIN parcels p ON p.city IS NOT DISTINCT FROM d.city AND opens <= scan_day
GROUP BY d.city, scan_day
