SELECT origin_city, count(*) AS volume, count(*) FILTER (status = 'Delayed') AS delayed,
       avg(shipping_cost) AS avg_cost
FROM shipping_history GROUP BY origin_city
