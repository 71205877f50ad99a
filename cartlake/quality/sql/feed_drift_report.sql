WITH sides AS (
    SELECT true AS in_history, reason, product_department, order_status FROM checked_events
    UNION ALL
    SELECT false, reason, product_department, order_status FROM checked_feed
), facets AS (
    SELECT in_history, 'outcome' AS dimension, coalesce(reason, 'valid') AS value FROM sides
    UNION ALL
    SELECT in_history, unnest(['product_department', 'order_status']), unnest([product_department, order_status])
    FROM sides WHERE reason IS NULL
), shares AS (
    SELECT dimension, value, count(*) FILTER (in_history) AS history_rows,
           count(*) FILTER (NOT in_history) AS feed_rows,
           history_rows / nullif(sum(history_rows) OVER (PARTITION BY dimension), 0) AS history_share,
           feed_rows / nullif(sum(feed_rows) OVER (PARTITION BY dimension), 0) AS feed_share
    FROM facets
    GROUP BY dimension, value
)
SELECT *, sum(abs(history_share - feed_share)) OVER (PARTITION BY dimension) / 2 AS dimension_distance FROM shares
