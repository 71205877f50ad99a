WITH cells AS (
    SELECT row_id, unreadable, unnest(['order_id', 'item_price', 'cart_action_count', 'order_date']) AS column_name,
           unnest([raw.order_id, raw.item_price, raw.cart_action_count, raw.order_date]) AS text
    FROM checked_events
), shapes AS (
    SELECT column_name, regexp_replace(${trim:text}, '[0-9]+', '9', 'g') AS shape, count(*) AS occurrences,
           arg_min(text, row_id) AS example
    FROM cells WHERE list_contains(unreadable, column_name) GROUP BY ALL
)
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, shape))::INT AS rank,
       shape, occurrences, example
FROM shapes
QUALIFY rank <= 10
