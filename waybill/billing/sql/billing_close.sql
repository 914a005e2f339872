WITH deciding AS (
    SELECT * FROM shipping_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY package_id ORDER BY changed_at DESC, correction_id DESC) = 1
), reported AS (
    SELECT * FROM shipping_history WHERE package_id NOT IN (SELECT package_id FROM deciding)
    QUALIFY row_number() OVER (
        PARTITION BY package_id
        ORDER BY shipped_at DESC NULLS LAST, origin_city DESC NULLS LAST,
                 destination_city DESC NULLS LAST, region DESC NULLS LAST, status DESC NULLS LAST,
                 weight_kg DESC NULLS LAST, shipping_cost DESC NULLS LAST,
                 account_id DESC NULLS LAST) = 1
), parcels AS (
    SELECT account_id, shipped_at, shipping_cost::DECIMAL(18, 2) AS base, CASE
        WHEN destination_city IN (SELECT city FROM region_members WHERE region = 'EU_WEST')
            THEN 'EU_WEST'
        WHEN destination_city IN (SELECT city FROM region_members WHERE region = 'EU_SOUTH')
            THEN 'EU_SOUTH'
        WHEN destination_city IN (SELECT city FROM city_list) THEN 'EU_NORTH' END AS due_region
    FROM (FROM reported UNION ALL BY NAME FROM deciding WHERE change_type = 'upsert')
), rated AS (
    SELECT *, (
        SELECT fuel_surcharge::DECIMAL(18, 2) FROM surcharge_changes
        WHERE region = due_region AND fuel_surcharge IS NOT NULL AND effective_at <= shipped_at
        ORDER BY effective_at DESC, recorded_at DESC, change_id DESC LIMIT 1
    ) AS rate
    FROM parcels
), judged AS (
    SELECT *, account_id IS NOT NULL AND base + rate IS NOT NULL AS is_billed FROM rated
)
SELECT account_id, date_trunc('month', shipped_at)::DATE AS ship_month,
       count(*) FILTER (is_billed) AS billed, count(*) FILTER (NOT is_billed) AS held,
       coalesce(sum(base) FILTER (is_billed), 0)::DOUBLE AS base_total,
       coalesce(sum(rate) FILTER (is_billed), 0)::DOUBLE AS surcharge_total,
       coalesce(sum(base + rate) FILTER (is_billed), 0)::DOUBLE AS invoice_total
FROM judged GROUP BY ALL
