SELECT row_id, negative AS failed_columns FROM checked_events WHERE reason = 'negative_numeric_value'
