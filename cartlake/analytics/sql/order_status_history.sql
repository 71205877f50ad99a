WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date, row_id) AS place,
           place - row_number() OVER (PARTITION BY order_id, order_status ORDER BY order_date, row_id) AS island
    FROM valid_events WHERE order_status <> ''
), runs AS (
    SELECT order_id, order_status, min(place) AS place, min(order_date) AS valid_from, count(*) AS event_rows
    FROM islands GROUP BY order_id, order_status, island
)
SELECT order_id, row_number() OVER history AS version, order_status, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current, event_rows
FROM runs
WINDOW history AS (PARTITION BY order_id ORDER BY place)
