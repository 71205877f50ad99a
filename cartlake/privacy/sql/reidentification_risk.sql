SELECT product_department, count(*) AS classes, sum(size)::BIGINT AS event_rows,
       count(*) FILTER (sessions < 5) AS risky_classes, sum(if(sessions < 5, size, 0))::BIGINT AS risky_rows,
       sum(if(sessions = 1, size, 0))::BIGINT AS single_session_rows, min(sessions) AS smallest_class
FROM (SELECT product_department, count(*) AS size, count(DISTINCT session_id) AS sessions
      FROM valid_events
      GROUP BY product_department, item_price, cart_action_count, order_status)
GROUP BY ALL
