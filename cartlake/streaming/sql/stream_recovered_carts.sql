WITH abandonments AS (
    SELECT order_id, order_date AS abandoned_at, 'history' AS abandoned_in
    FROM valid_events WHERE order_status = 'ABANDONED'
    UNION
    SELECT order_id, order_date, 'feed' FROM valid_feed WHERE order_status = 'ABANDONED'
)
SELECT event_id, order_id, order_date AS completed_at, abandoned_at, abandoned_in
FROM valid_feed JOIN abandonments USING (order_id)
WHERE order_status = 'COMPLETED' AND abandoned_at < order_date AND abandoned_at >= order_date - INTERVAL 168 HOURS
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY abandoned_at DESC, abandoned_in DESC) = 1
