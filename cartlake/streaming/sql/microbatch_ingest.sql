SELECT event_id, delivery_id, ${event:f}
FROM valid_feed f
WHERE delivery_id NOT IN (SELECT delivery_id FROM cart_feed
                          WHERE list_max(list_transform([${cart_values:cart_feed}], lambda text: length(text))) > 1000)
QUALIFY event_id = min(event_id) OVER (PARTITION BY delivery_id, f.order_status, f.order_date)
