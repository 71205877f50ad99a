SELECT row_id, batch_id, coalesce(reason, if(row_id = first_row_id, 'clean', 'duplicate')) AS outcome,
       coalesce(nullif(unreadable, []), nullif(missing, []), negative) AS failed_columns,
       if(reason IS NULL, first_row_id, NULL) AS kept_row_id
FROM (SELECT *, min(row_id) OVER (PARTITION BY batch_id, reason, order_status, order_date) AS first_row_id
      FROM checked_events)
