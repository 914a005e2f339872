WITH regions AS (
    SELECT region,
        (SELECT count(*) FROM shipping_history h WHERE h.region IS NOT DISTINCT FROM r.region)
            AS shipments,
        (SELECT count(*) FROM fuel_index f WHERE f.region IS NOT DISTINCT FROM r.region)
            AS index_rows,
        (SELECT count(*) FROM shipping_history h JOIN fuel_index f USING (region)
         WHERE h.region = r.region) AS invoice_lines,
        (SELECT sum(shipping_cost::DECIMAL(18, 2))::DOUBLE FROM shipping_history h
         WHERE h.region IS NOT DISTINCT FROM r.region) AS base_total
    FROM (SELECT region FROM shipping_history UNION SELECT region FROM fuel_index) r
)
SELECT *, CASE
    WHEN shipments = 0 THEN 'unused'
    WHEN invoice_lines = 0 THEN 'dropped'
    WHEN index_rows > 1 THEN 'repeated'
    WHEN region IN (SELECT region FROM fuel_index WHERE fuel_surcharge IS NULL) THEN 'no_amount'
    ELSE 'ok' END AS verdict
FROM regions
