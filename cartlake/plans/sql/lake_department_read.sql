SELECT product_department, order_status, count(*) AS event_rows, count(DISTINCT session_id) AS sessions
FROM kept_events
WHERE product_department IN ('TOYS', 'HEALTH/BEAUTY', '007') OR product_department IS NULL
GROUP BY ALL
