WITH days AS (
    SELECT product_department, order_date::DATE AS day, count(*) FILTER (order_status = 'ABANDONED') AS abandoned,
           count(*) AS closed
    FROM valid_events WHERE order_status IN ('ABANDONED', 'COMPLETED') GROUP BY ALL
)
SELECT product_department, day, abandoned AS abandoned_count, closed - abandoned AS completed_count,
       abandoned / closed AS abandonment_rate, (sum(abandoned) OVER last_week)::BIGINT AS abandoned_7d,
       sum(abandoned) OVER earlier / sum(closed) OVER earlier AS baseline_rate,
       coalesce(4 * abandoned * sum(closed) OVER earlier > 5 * closed * sum(abandoned) OVER earlier, false) AS is_spike
FROM days
WINDOW last_week AS (PARTITION BY product_department ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING),
       earlier AS (PARTITION BY product_department ORDER BY day
                   RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
