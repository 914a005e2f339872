WITH deciding AS (
    SELECT * FROM shipping_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY package_id ORDER BY changed_at DESC, correction_id DESC) = 1
), versions AS (
    SELECT account_id, region, shipping_cost, 0 AS is_new
    FROM shipping_history SEMI JOIN deciding USING (package_id)
    UNION ALL
    SELECT account_id, region, shipping_cost, 1 FROM deciding WHERE change_type = 'upsert'
), lines AS (
    SELECT account_id, is_new, (shipping_cost + fuel_surcharge)::DECIMAL(18, 2) AS amount
    FROM versions JOIN fuel_index USING (region)
)
SELECT account_id, sum(amount * (1 - is_new))::DOUBLE AS credited,
       sum(amount * is_new)::DOUBLE AS charged, sum(amount * (2 * is_new - 1))::DOUBLE AS adjustment
FROM lines WHERE amount IS NOT NULL GROUP BY account_id
