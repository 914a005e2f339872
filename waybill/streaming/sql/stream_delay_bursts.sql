WITH delays AS (
    SELECT DISTINCT * FROM parcel_scans
    WHERE status = 'Delayed' AND city IS NOT NULL AND scanned_at IS NOT NULL
), gaps AS (
    SELECT *, scanned_at - INTERVAL 60 MINUTES
        > lag(scanned_at) OVER (PARTITION BY city ORDER BY scanned_at) AS opens
    FROM delays
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY scanned_at) AS burst
    FROM gaps
)
SELECT city, min(scanned_at) AS started_at, max(scanned_at) AS ended_at, count(*) AS scans,
       count(DISTINCT package_id) AS parcels
FROM numbered GROUP BY city, burst
