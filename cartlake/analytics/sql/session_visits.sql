WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY session_id ORDER BY order_date, row_id) AS gap
    FROM valid_events
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY session_id ORDER BY order_date, row_id) AS visit_number
    FROM gaps
)
SELECT ${digest:session_id} AS session_id, visit_number, min(order_date) AS started_at, max(order_date) AS ended_at,
       count(*) AS event_rows, count(DISTINCT order_id) AS orders,
       last(order_status ORDER BY order_date, row_id) AS last_status
FROM numbered
GROUP BY numbered.session_id, visit_number
