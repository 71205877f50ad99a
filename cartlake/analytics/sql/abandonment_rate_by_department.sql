WITH ended AS (
    SELECT DISTINCT ${cart_values:e},
           first_value(order_status) OVER (PARTITION BY order_id ORDER BY order_date DESC, row_id DESC) AS outcome
    FROM valid_events e
)
SELECT product_department, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (outcome = 'ABANDONED') AS abandoned_orders,
       count(DISTINCT order_id) FILTER (outcome = 'COMPLETED') AS completed_orders,
       abandoned_orders / nullif(abandoned_orders + completed_orders, 0) AS abandonment_rate,
       sum(if(outcome = 'ABANDONED' AND order_status = 'PENDING' AND isfinite(item_price), item_price, 0)) AS lost_value
FROM ended
GROUP BY product_department
