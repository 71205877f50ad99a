SELECT 'events' AS dataset, count(*) AS row_count FROM kept_events
UNION ALL
SELECT 'abandoned_metrics', count(*)
FROM (SELECT DISTINCT product_department FROM kept_events WHERE order_status = 'ABANDONED')
UNION ALL
SELECT unnest(['quarantine_first_run', 'quarantine_second_run']), count(reason) FROM checked_events
