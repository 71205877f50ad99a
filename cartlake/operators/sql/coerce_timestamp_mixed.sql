SELECT row_id, order_date, list_contains(unreadable, 'order_date') AS failed FROM checked_events
