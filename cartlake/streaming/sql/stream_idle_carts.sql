SELECT event_id, order_id, order_status, order_date + INTERVAL 30 MINUTES AS alert_at,
       lead(order_date) OVER (PARTITION BY order_id ORDER BY order_date, event_id) AS resumed_at
FROM valid_feed
QUALIFY order_status IN ('PENDING', 'CHECKOUT') AND coalesce(resumed_at > alert_at, true)
    AND alert_at <= (SELECT max(arrived_at) FROM cart_feed)
