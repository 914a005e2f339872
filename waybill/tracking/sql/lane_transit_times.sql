WITH shipments AS (
    SELECT DISTINCT package_id, origin_city, destination_city, shipped_at FROM shipping_history
    WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL AND shipped_at IS NOT NULL
), timed AS (
    SELECT *, date_diff('microsecond', shipped_at, (
        SELECT min(scanned_at) FROM parcel_scans s
        WHERE s.package_id = h.package_id AND status = 'Delivered' AND scanned_at >= shipped_at
    )) / 3600e6 AS transit
    FROM shipments h
)
SELECT origin_city, destination_city, count(*) AS shipments, count(transit) AS delivered,
       count(*) FILTER (transit <= 72) AS within_72h, avg(transit) AS avg_hours,
       median(transit) AS median_hours
FROM timed GROUP BY origin_city, destination_city
