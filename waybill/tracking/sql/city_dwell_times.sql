WITH scans AS (
    SELECT DISTINCT * FROM parcel_scans WHERE package_id IS NOT NULL AND scanned_at IS NOT NULL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY scanned_at, scan_id)
            - row_number() OVER (PARTITION BY package_id, city ORDER BY scanned_at, scan_id) AS run
    FROM scans WHERE city IS NOT NULL
), stays AS (
    SELECT city, CASE WHEN count(*) > 1
        THEN date_diff('microsecond', min(scanned_at), max(scanned_at)) / 3600e6 END AS dwell
    FROM runs GROUP BY package_id, city, run
)
SELECT city, count(*) AS stays, count(dwell) AS timed_stays, avg(dwell) AS avg_hours,
       list(dwell ORDER BY dwell NULLS LAST)[(9 * count(dwell) + 9) // 10] AS p90_hours
FROM stays GROUP BY city
