SELECT grouping(product_department) = 1 AS all_departments, grouping(month) = 1 AS all_months,
       grouping(device) = 1 AS all_devices, product_department, month, device, count(*) AS event_rows,
       count(*) FILTER (order_status = 'ABANDONED') AS abandoned_count,
       count(DISTINCT session_id) FILTER (order_status = 'ABANDONED') AS abandoning_sessions
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM valid_events)
GROUP BY CUBE (product_department, month, device)
HAVING count(*) > 0
