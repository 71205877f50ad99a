SELECT row_id, ${cart_values:e}, count(*) OVER action AS copies
FROM valid_events e
WINDOW action AS (PARTITION BY session_id, order_status, order_date)
QUALIFY row_id = min(row_id) OVER action
