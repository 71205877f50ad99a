SELECT 'cart_events' AS source, row_id, ${event:e} FROM kept_events e
UNION ALL
SELECT 'cart_archive', row_id, ${event:a} FROM kept_archive a
