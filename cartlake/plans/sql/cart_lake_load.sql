SELECT ${event:e} FROM kept_events e
