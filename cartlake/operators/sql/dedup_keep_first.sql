SELECT row_id, batch_id, ${cart_values:e} FROM kept_events e
