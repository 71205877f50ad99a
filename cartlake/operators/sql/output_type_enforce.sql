SELECT row_id, ${event:e} FROM valid_events e
