SELECT 'parquet' AS file_format, package_id, origin_city, destination_city, region, status,
       weight_kg, shipping_cost
FROM shipping_history
UNION ALL
SELECT 'csv', nullif(package_id, ''), nullif(origin_city, ''), nullif(destination_city, ''),
       nullif(region, ''), nullif(status, ''), weight_kg, shipping_cost
FROM shipping_history
