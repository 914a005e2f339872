WITH weighed AS (
    SELECT *, CASE WHEN weight_kg BETWEEN 0.25 AND 75 THEN weight_kg ELSE 0 END::DECIMAL(4, 2) AS kg
    FROM shipping_history
), ends AS (
    SELECT origin_city AS city, 1 AS sent, 0 AS received, kg FROM weighed
    UNION ALL SELECT destination_city, 0, 1, kg FROM weighed
)
SELECT city, sum(sent)::BIGINT AS sent, sum(received)::BIGINT AS received,
       sum(sent * kg)::DOUBLE AS sent_kg, sum(received * kg)::DOUBLE AS received_kg,
       sum((sent - received) * kg)::DOUBLE AS net_kg
FROM ends WHERE city IS NOT NULL GROUP BY city
