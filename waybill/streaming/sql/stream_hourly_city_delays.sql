SELECT city, date_trunc('hour', scanned_at) AS hour_start, count(DISTINCT scan_id) AS scans,
       count(DISTINCT scan_id) FILTER (status = 'Delayed') AS delayed_scans,
       delayed_scans / scans AS delay_rate
FROM parcel_scans WHERE city IS NOT NULL AND received_at <= scanned_at + INTERVAL 24 HOURS
GROUP BY city, hour_start
