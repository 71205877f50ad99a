SELECT product_department, count(*) AS rows_before, count(erased) AS rows_erased,
       count(*) - count(erased) AS rows_after,
       count(*) FILTER (erased IS NULL AND order_status = 'ABANDONED') AS abandoned_count
FROM kept_events
LEFT JOIN (SELECT DISTINCT session_id, true AS erased FROM standard_requests WHERE kind = 'ERASE') USING (session_id)
GROUP BY ALL
