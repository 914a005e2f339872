WITH scans AS (
    SELECT DISTINCT *, ceil(date_diff('microsecond', scanned_at, received_at) / 1e6)::BIGINT AS lag
    FROM parcel_scans
)
SELECT city, count(*) AS scans, count(*) FILTER (scanned_at IS NULL) AS untimed,
       count(*) FILTER (received_at > scanned_at + INTERVAL 24 HOURS) AS late,
       count(*) FILTER (scanned_at >= received_at + INTERVAL 1 SECOND) AS ahead,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(99 * count(lag) + 99) // 100] AS p99_lag
FROM scans GROUP BY city
