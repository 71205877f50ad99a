WITH policies AS (
    SELECT scope, unnest(['status_date', 'session_status_date']) AS dedup_key
    FROM (SELECT unnest(['batch', 'global']) AS scope)
), marked AS (
    SELECT scope, dedup_key, order_status, row_id = first_value(row_id) OVER duplicates AS kept,
           session_id <> first_value(session_id) OVER duplicates AS other_session
    FROM policies LEFT JOIN valid_events ON true
    WINDOW duplicates AS (PARTITION BY scope, dedup_key, if(scope = 'batch', batch_id, 0),
                          if(dedup_key = 'status_date', '', session_id), order_status, order_date ORDER BY row_id)
)
SELECT scope, dedup_key, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS dropped_rows,
       count(*) FILTER (other_session) AS dropped_other_session,
       count(*) FILTER (kept AND order_status = 'ABANDONED') AS abandoned_count
FROM marked
GROUP BY ALL
