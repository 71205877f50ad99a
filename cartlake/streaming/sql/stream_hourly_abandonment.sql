SELECT date_trunc('hour', order_date) AS hour_start, product_department, count(*) AS events,
       count(*) FILTER (order_status = 'ABANDONED') AS abandoned_count,
       count(*) FILTER (order_status = 'COMPLETED') AS completed_count
FROM valid_feed
WHERE order_date BETWEEN arrived_at - INTERVAL 2 HOURS AND arrived_at + INTERVAL 2 HOURS
GROUP BY ALL
