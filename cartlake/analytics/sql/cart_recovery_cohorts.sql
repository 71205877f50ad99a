WITH abandoned AS (
    SELECT order_id, min(order_date) AS left_at FROM valid_events WHERE order_status = 'ABANDONED' GROUP BY ALL
), delays AS (
    SELECT left_at, (SELECT epoch_us(min(order_date)) FROM valid_events e
                     WHERE e.order_id = a.order_id AND order_status = 'COMPLETED' AND order_date > left_at)
                    - epoch_us(left_at) AS delay
    FROM abandoned a
)
SELECT date_trunc('week', left_at)::DATE AS week, count(*) AS abandoned_orders,
       count(*) FILTER (delay <= 24 * 3600e6) AS recovered_1d, count(*) FILTER (delay <= 168 * 3600e6) AS recovered_7d,
       count(delay) AS recovered_ever, quantile_disc(delay, 0.5) // 1000000 AS median_delay_seconds
FROM delays
GROUP BY week
