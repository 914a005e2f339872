WITH latest AS (
    SELECT * FROM parcel_scans
    WHERE scanned_at IS NOT NULL AND status IN ('Delivered', 'In-Transit', 'Delayed')
    QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY scanned_at DESC, scan_id DESC) = 1
)
SELECT h.package_id, h.status AS old_status, coalesce(s.status, h.status) AS status,
       s.scanned_at AS status_at
FROM shipping_history h LEFT JOIN latest s USING (package_id)
