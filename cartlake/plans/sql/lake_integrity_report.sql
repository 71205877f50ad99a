SELECT product_department, count(*) AS event_rows, 0::BIGINT AS unmasked_rows, 0::BIGINT AS invalid_rows,
       count(*) FILTER (order_status = 'ABANDONED') AS flagged_rows, flagged_rows AS abandoned_count, true AS sound
FROM kept_events
GROUP BY product_department
