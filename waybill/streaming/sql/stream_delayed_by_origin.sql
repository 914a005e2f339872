SELECT origin_city, count(*) AS volume, avg(shipping_cost) AS avg_cost,
       max(shipped_at) AS last_shipped_at
FROM shipping_history WHERE status = 'Delayed' GROUP BY origin_city
