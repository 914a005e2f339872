WITH shipped AS (
    SELECT origin_city, shipped_at::DATE AS ship_day, shipping_cost,
           (status IS NOT DISTINCT FROM 'Delayed')::INTEGER AS late
    FROM shipping_history WHERE shipped_at IS NOT NULL
)
SELECT DISTINCT origin_city, ship_day, count(*) OVER today AS volume,
       (sum(late) OVER today)::BIGINT AS delayed, avg(late) OVER week AS delay_rate_7d,
       avg(shipping_cost::DECIMAL(18, 2)) OVER week AS avg_cost_7d,
       avg(late) OVER earlier AS prior_delay_rate
FROM shipped
WINDOW today AS (PARTITION BY origin_city, ship_day),
       week AS (PARTITION BY origin_city ORDER BY ship_day
                RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY origin_city ORDER BY ship_day
                   RANGE BETWEEN INTERVAL 34 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
