SELECT product_department, count(*) AS abandoned_count
FROM kept_events
WHERE order_status = 'ABANDONED'
GROUP BY ALL
