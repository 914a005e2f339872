WITH breaches AS (
    SELECT NOT regexp_full_match(package_id, 'PKG-[0-9]{6,}') AS id_format,
           count(*) OVER (PARTITION BY package_id) > 1 AS id_repeated,
           origin_city IS NULL OR destination_city IS NULL OR region IS NULL OR status IS NULL
               OR weight_kg IS NULL OR shipping_cost IS NULL AS missing_value,
           origin_city = destination_city AS same_city,
           region NOT IN ('EU_NORTH', 'EU_SOUTH', 'EU_WEST') AS unknown_region,
           status NOT IN ('Delivered', 'In-Transit', 'Delayed') AS unknown_status,
           weight_kg NOT BETWEEN 0.25 AND 75 AS weight_range,
           shipping_cost::DECIMAL(18, 2) - 4.5 - 0.85 * weight_kg::DECIMAL(14, 2)
               NOT BETWEEN -0.005 AND 120.005 AS tariff_band
    FROM shipping_history
), counts AS (
    SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) AS "\0" FROM breaches
)
SELECT rule_name, violations, checked
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked) INTO NAME rule_name VALUE violations)
