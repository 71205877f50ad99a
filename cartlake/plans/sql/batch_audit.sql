SELECT batch_id, min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS rows_in,
       count(DISTINCT (order_status, order_date)) FILTER (reason IS NULL) AS rows_out,
       count(reason) AS quarantined,
       rows_in - rows_out - quarantined AS duplicates
FROM checked_events
GROUP BY batch_id
