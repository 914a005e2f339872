WITH deciding AS (
    SELECT * FROM shipping_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY package_id ORDER BY changed_at DESC, correction_id DESC) = 1
)
SELECT * FROM shipping_history WHERE package_id NOT IN (SELECT package_id FROM deciding)
UNION ALL BY NAME
SELECT * EXCLUDE (correction_id, change_type, changed_at) FROM deciding WHERE change_type = 'upsert'
