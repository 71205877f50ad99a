SELECT product_department, count(*) AS abandoned_count, sum(if(isfinite(item_price), item_price, 0)) AS abandoned_value,
       max(arrived_at) AS last_arrived_at
FROM valid_feed
WHERE order_status = 'ABANDONED'
GROUP BY ALL
