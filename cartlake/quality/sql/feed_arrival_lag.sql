SELECT arrived_at::DATE AS day, count(*) AS events, sum(copies - 1)::BIGINT AS redeliveries,
       count(*) FILTER (order_date > arrived_at) AS future_dated,
       count(*) FILTER (order_date BETWEEN arrived_at - INTERVAL 1 MINUTE AND arrived_at) AS within_1m,
       count(*) FILTER (order_date BETWEEN arrived_at - INTERVAL 1 HOUR AND arrived_at) AS within_1h,
       count(*) FILTER (order_date BETWEEN arrived_at - INTERVAL 1 DAY AND arrived_at) AS within_1d,
       count(*) FILTER (order_date BETWEEN arrived_at - INTERVAL 7 DAYS AND arrived_at) AS within_7d
FROM valid_feed JOIN (SELECT event_id, count(*) AS copies FROM cart_feed GROUP BY event_id) USING (event_id)
GROUP BY day
