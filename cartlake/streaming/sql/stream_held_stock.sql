WITH held AS (
    SELECT DISTINCT order_id, product_department, item_price, order_date
    FROM valid_feed
    QUALIFY order_status = 'PENDING'
        AND first_value(order_status) OVER (PARTITION BY order_id ORDER BY order_date DESC, event_id DESC)
            IN ('PENDING', 'CHECKOUT')
)
SELECT product_department, count(DISTINCT order_id) AS open_orders, count(*) AS held_items,
       sum(if(isfinite(item_price), item_price, 0)) AS held_value
FROM held
GROUP BY ALL
