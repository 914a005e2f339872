SELECT 'shipping_history' AS source_table, * EXCLUDE (shipped_at, account_id) FROM shipping_history
UNION ALL BY NAME
SELECT 'legacy_shipments' AS source_table, * FROM legacy_shipments
