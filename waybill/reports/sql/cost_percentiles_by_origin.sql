SELECT origin_city, count(*) AS priced, min(shipping_cost) AS min_cost,
       quantile_cont(shipping_cost, 0.5) AS p50, quantile_cont(shipping_cost, 0.9) AS p90,
       quantile_cont(shipping_cost, 0.99) AS p99, max(shipping_cost) AS max_cost
FROM shipping_history WHERE shipping_cost IS NOT NULL GROUP BY origin_city
