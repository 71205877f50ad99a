SELECT row_id, order_id, item_price, cart_action_count,
       list_filter(unreadable, lambda name: name <> 'order_date') AS failed_columns
FROM checked_events
