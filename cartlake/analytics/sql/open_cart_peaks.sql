WITH opened AS (
    SELECT order_id, min(order_date) AS opens FROM valid_events WHERE order_status = 'PENDING' GROUP BY ALL
), carts AS (
    SELECT opens, least(opens + INTERVAL 24 HOURS,
                        (SELECT min(order_date) FROM valid_events e
                         WHERE e.order_id = o.order_id AND order_date >= opens
                           AND order_status IN ('ABANDONED', 'COMPLETED', 'CANCELLED'))) AS closes
    FROM opened o
), levels AS (
    SELECT instant, (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS level
    FROM (SELECT unnest([opens, closes, closes::DATE::TIMESTAMP]) AS instant, unnest([1, -1, 0]) AS step FROM carts)
    GROUP BY instant
)
SELECT instant::DATE AS day, level AS peak_open_carts, instant AS peak_at
FROM levels
WHERE level > 0
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY level DESC, instant) = 1
