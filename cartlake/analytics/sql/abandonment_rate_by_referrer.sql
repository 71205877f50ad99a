WITH visits AS (
    SELECT *, nullif(lower(regexp_extract(${trim:referrer}, '^\w+://(?:[^/?#@]*@)?(\[[^/?#\]]*\]|[^/?#:]+)', 1)), '')
                  AS host
    FROM valid_events
), orders AS (
    SELECT first(host ORDER BY order_date, row_id) FILTER (host IS NOT NULL) AS referrer_host,
           last(order_status ORDER BY order_date, row_id) AS outcome
    FROM visits GROUP BY order_id
)
SELECT referrer_host, count(*) AS orders, count(*) FILTER (outcome = 'ABANDONED') AS abandoned_orders,
       count(*) FILTER (outcome = 'COMPLETED') AS completed_orders,
       abandoned_orders / nullif(abandoned_orders + completed_orders, 0) AS abandonment_rate
FROM orders
GROUP BY referrer_host
