WITH kept AS (
    SELECT * FROM shipping_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY package_id, changed_at ORDER BY correction_id DESC) = 1
), versions AS (
    SELECT *, NULL::BIGINT AS correction_id, NULL::TIMESTAMP AS valid_from FROM shipping_history
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_type, changed_at), changed_at AS valid_from
    FROM kept WHERE change_type = 'upsert'
), bounded AS (
    SELECT *, (
        SELECT min(changed_at) FROM kept k
        WHERE k.package_id = v.package_id AND (valid_from IS NULL OR changed_at > valid_from)
    ) AS valid_to
    FROM versions v
)
SELECT b.*, k.change_type AS ended_by
FROM bounded b LEFT JOIN kept k ON k.package_id = b.package_id AND k.changed_at = b.valid_to
