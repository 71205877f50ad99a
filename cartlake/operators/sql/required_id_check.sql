SELECT row_id, missing AS failed_columns FROM checked_events WHERE reason = 'missing_required_identifier'
