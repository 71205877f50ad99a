SELECT row_id, unreadable AS failed_columns FROM checked_events WHERE reason = 'schema_dtype_mismatch'
