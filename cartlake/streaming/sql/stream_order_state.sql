SELECT order_id, event_id AS last_event_id, ${digest:session_id} AS session_id, order_status,
       order_status IS NOT DISTINCT FROM 'ABANDONED' AS is_abandoned,
       bool_or(is_abandoned) OVER (PARTITION BY order_id) AS ever_abandoned,
       min(order_date) OVER (PARTITION BY order_id) AS opened_at, order_date AS updated_at
FROM valid_feed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC, event_id DESC) = 1
