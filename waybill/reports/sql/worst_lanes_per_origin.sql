WITH lanes AS (
    SELECT origin_city, destination_city, count(*) AS volume,
           count(*) FILTER (status = 'Delayed') AS delayed,
           avg(shipping_cost) FILTER (status = 'Delayed') AS avg_delayed_cost
    FROM shipping_history WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL
    GROUP BY origin_city, destination_city
)
SELECT origin_city,
       (row_number() OVER (PARTITION BY origin_city
                           ORDER BY delayed DESC, volume, destination_city))::INTEGER AS lane_rank,
       destination_city, volume, delayed, delayed / volume AS delay_rate, avg_delayed_cost
FROM lanes WHERE delayed > 0 QUALIFY lane_rank <= 3
