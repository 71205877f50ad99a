WITH columns AS (
    SELECT unnest(['order_id', 'session_id', 'product_department', 'item_price', 'cart_action_count', 'order_status',
                   'order_date']) AS column_name,
           unnest(range(1, 8)) AS place
), cells AS (
    SELECT row_id, unreadable, unnest(range(1, 8)) AS place, unnest([${cart_values:raw}]) AS text,
           unnest([order_id::VARCHAR, session_id, product_department, item_price::VARCHAR, cart_action_count::VARCHAR,
                   order_status, order_date::VARCHAR]) AS value
    FROM checked_events
)
SELECT column_name, count(row_id) AS total_rows, count(row_id) - count(text) AS null_values,
       count(*) FILTER (${trim:text} = '') AS blank_values, count(*) FILTER (${trim:text} <> text) AS padded_values,
       count(*) FILTER (list_contains(unreadable, column_name)) AS unreadable_values,
       count(DISTINCT text) AS distinct_raw, count(DISTINCT value) AS distinct_read,
       max(length(text))::INT AS max_length
FROM columns LEFT JOIN cells USING (place)
GROUP BY column_name
