SELECT event_id, ${event:f}
FROM valid_feed f
ANTI JOIN valid_events e
    ON e.session_id = f.session_id AND e.order_date = f.order_date
   AND e.order_status IS NOT DISTINCT FROM f.order_status
QUALIFY event_id = min(event_id) OVER (PARTITION BY f.session_id, f.order_status, f.order_date)
