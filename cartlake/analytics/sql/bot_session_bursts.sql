WITH actions AS (
    SELECT DISTINCT ${cart_values:e} FROM valid_events e WHERE session_id <> 's-guest'
), spans AS (
    SELECT session_id, order_date, order_status,
           count(*) FILTER (order_status = 'ABANDONED') OVER (PARTITION BY session_id) AS abandoned_count,
           count(*) FILTER (order_status = 'PENDING') OVER (PARTITION BY session_id ORDER BY epoch_us(order_date)
               RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS adds
    FROM actions
)
SELECT ${digest:session_id} AS session_id, adds AS peak_adds, order_date AS burst_at, abandoned_count
FROM spans
WHERE order_status = 'PENDING' AND adds >= 15
QUALIFY row_number() OVER (PARTITION BY spans.session_id ORDER BY adds DESC, order_date) = 1
