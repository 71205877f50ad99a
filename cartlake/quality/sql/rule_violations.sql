WITH rules AS (
    SELECT 'unreadable' AS rule, unnest(['order_id', 'item_price', 'cart_action_count', 'order_date']) AS column_name
    UNION ALL SELECT 'missing', unnest(['order_id', 'session_id', 'order_date'])
    UNION ALL SELECT 'negative', unnest(['item_price', 'cart_action_count'])
), violations AS (
    SELECT row_id, 'unreadable' AS rule, unnest(unreadable) AS column_name FROM checked_events
    UNION ALL SELECT row_id, 'missing', unnest(missing) FROM checked_events
    UNION ALL SELECT row_id, 'negative', unnest(negative) FROM checked_events
)
SELECT rule, column_name, count(row_id) AS violating_rows, count(*) FILTER (of_row = 1) AS sole_violations,
       min(row_id) AS first_row_id
FROM rules LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY row_id) AS of_row FROM violations) USING (rule, column_name)
GROUP BY ALL
