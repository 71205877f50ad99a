WITH answers AS (
    SELECT request_id, session_id,
           (SELECT count(*) FROM cart_events s WHERE ${trim:s.session_id} = r.session_id) AS source_rows,
           (SELECT count(DISTINCT event_id) FROM cart_feed s WHERE ${trim:s.session_id} = r.session_id) AS feed_events,
           (SELECT count(*) FROM order_export s WHERE ${trim:s.session_id} = r.session_id) AS export_rows,
           (SELECT count(*) FROM quarantine_backlog s WHERE ${trim:s.session_id} = r.session_id) AS quarantine_rows
    FROM standard_requests r
    WHERE kind = 'ACCESS'
)
SELECT request_id,
       CASE WHEN session_id IS NULL THEN 'refused'
            WHEN source_rows + feed_events + export_rows + quarantine_rows > 0 THEN 'found'
            ELSE 'not_found' END AS state,
       source_rows, feed_events, export_rows, quarantine_rows
FROM answers
