WITH RECURSIVE scans AS (
    SELECT DISTINCT * FROM parcel_scans WHERE package_id IS NOT NULL AND scanned_at IS NOT NULL
), legs AS (
    SELECT city AS src, lead(city) OVER parcel AS dst, scanned_at AS departs_at,
           lead(scanned_at) OVER parcel AS arrives_at
    FROM scans WHERE city IN (SELECT city FROM city_list)
    WINDOW parcel AS (PARTITION BY package_id ORDER BY scanned_at, scan_id) QUALIFY src <> dst
), busiest AS (
    SELECT src AS hub FROM legs GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
), arrivals (city, hub, arrives_at) AS (
    SELECT hub, hub, TIMESTAMP '2024-02-01' FROM busiest
    UNION
    SELECT dst, hub, min(l.arrives_at)
    FROM arrivals a JOIN legs l ON src = city AND departs_at >= a.arrives_at GROUP BY dst, hub
)
SELECT city, hub, min(arrives_at) AS earliest_at FROM arrivals WHERE city <> hub GROUP BY city, hub
