WITH gaps AS (
    SELECT row_id, order_date, (order_id, session_id, product_department, item_price, order_status) AS action,
           epoch_us(order_date) - lag(epoch_us(order_date)) OVER (PARTITION BY action ORDER BY order_date, row_id)
               AS gap_micros
    FROM valid_events
)
SELECT row_id,
       last_value(if(gap_micros <= 60000000, NULL, row_id) IGNORE NULLS)
           OVER (PARTITION BY action ORDER BY order_date, row_id) AS original_row_id,
       gap_micros
FROM gaps
QUALIFY gap_micros <= 60000000
