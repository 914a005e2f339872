WITH scans AS (
    SELECT DISTINCT * FROM parcel_scans WHERE package_id IS NOT NULL AND scanned_at IS NOT NULL
), runs AS (
    SELECT *, row_number() OVER parcel AS step, lead(scanned_at) OVER parcel AS next_at,
           count(*) FILTER (status <> 'Delayed') OVER parcel AS run
    FROM scans WHERE status IN ('Delivered', 'In-Transit', 'Delayed')
    WINDOW parcel AS (PARTITION BY package_id ORDER BY scanned_at, scan_id)
)
SELECT package_id,
       (row_number() OVER (PARTITION BY package_id ORDER BY run))::INTEGER AS episode_no,
       min(scanned_at) AS started_at, first(city ORDER BY step) AS city,
       first(note ORDER BY step) AS note, count(*) AS scans,
       last(next_at ORDER BY step) AS ended_at,
       date_diff('microsecond', started_at, ended_at) / 3600e6 AS held_hours
FROM runs WHERE status = 'Delayed' GROUP BY package_id, run
