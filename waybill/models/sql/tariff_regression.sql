WITH fits AS (
    SELECT region, count(*) AS shipments, count(DISTINCT weight_kg) AS weights,
           count(DISTINCT shipping_cost) AS costs,
           regr_intercept(shipping_cost, weight_kg) AS intercept,
           regr_slope(shipping_cost, weight_kg) AS slope, regr_r2(shipping_cost, weight_kg) AS r2
    FROM shipping_history
    WHERE region IS NOT NULL AND weight_kg BETWEEN 0.25 AND 75
      AND shipping_cost BETWEEN 4.71 AND 188.25
    GROUP BY region
)
SELECT region, shipments, CASE WHEN weights > 1 THEN intercept END AS base_fee,
       CASE WHEN weights > 1 THEN slope END AS per_kg,
       CASE WHEN weights > 1 AND costs > 1 THEN r2 END AS r_squared
FROM fits
