SELECT row_id, ${cart_values:cart_events} FROM cart_events
