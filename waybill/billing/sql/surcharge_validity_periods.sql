WITH kept AS (
    SELECT * FROM surcharge_changes WHERE region IS NOT NULL AND fuel_surcharge IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region, effective_at ORDER BY recorded_at DESC, change_id DESC) = 1
), starts AS (
    SELECT * FROM kept QUALIFY fuel_surcharge IS DISTINCT FROM
        lag(fuel_surcharge) OVER (PARTITION BY region ORDER BY effective_at)
), periods AS (
    SELECT region, effective_at AS valid_from,
           lead(effective_at) OVER (PARTITION BY region ORDER BY effective_at) AS valid_to,
           fuel_surcharge
    FROM starts
)
SELECT *, (
    SELECT count(*) FROM shipping_history h
    WHERE h.region = p.region AND shipped_at >= valid_from
      AND (valid_to IS NULL OR shipped_at < valid_to)
) AS shipments
FROM periods p
