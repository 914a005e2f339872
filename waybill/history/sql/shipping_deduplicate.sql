WITH versions AS (SELECT *, count(*) AS n FROM shipping_history GROUP BY ALL)
SELECT * EXCLUDE (n), (sum(n) OVER parcel)::BIGINT AS copies, count(*) OVER parcel AS versions
FROM versions
WINDOW parcel AS (PARTITION BY package_id)
QUALIFY row_number() OVER (
    PARTITION BY package_id
    ORDER BY shipped_at DESC NULLS LAST, origin_city DESC NULLS LAST,
             destination_city DESC NULLS LAST, region DESC NULLS LAST, status DESC NULLS LAST,
             weight_kg DESC NULLS LAST, shipping_cost DESC NULLS LAST, account_id DESC NULLS LAST
) = 1
