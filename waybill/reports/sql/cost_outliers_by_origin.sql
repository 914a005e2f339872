WITH charged AS (
    SELECT *, shipping_cost::DECIMAL(18, 2) - 4.5 - 0.85 * weight_kg::DECIMAL(14, 2) AS extra
    FROM shipping_history
    WHERE origin_city IS NOT NULL AND shipping_cost IS NOT NULL AND weight_kg BETWEEN 0.25 AND 75
), medians AS (
    SELECT origin_city, list_sort(list(extra))[(count(*) + 1) // 2] AS usual
    FROM charged GROUP BY origin_city HAVING count(*) >= 5
), spreads AS (
    SELECT origin_city, usual, list_sort(list(abs(extra - usual)))[(count(*) + 1) // 2] AS spread
    FROM charged JOIN medians USING (origin_city) GROUP BY origin_city, usual
)
SELECT package_id, origin_city, shipping_cost, extra::DOUBLE AS extra_charge,
       usual::DOUBLE AS usual_extra, spread::DOUBLE AS spread
FROM charged JOIN spreads USING (origin_city) WHERE abs(extra - usual) > 5 * spreads.spread
