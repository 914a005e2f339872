SELECT package_id, account_id, region, shipped_at, shipping_cost AS base_rate, fuel_surcharge,
       shipping_cost + fuel_surcharge AS total_invoice
FROM (SELECT DISTINCT * FROM shipping_history) JOIN fuel_index USING (region)
