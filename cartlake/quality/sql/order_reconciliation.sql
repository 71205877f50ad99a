WITH carts AS (
    SELECT order_id, order_status AS cart_status, true AS in_carts FROM valid_events
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC, row_id DESC) = 1
), exported AS (
    SELECT order_id, order_status AS export_status, true AS in_export FROM valid_export
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp DESC, row_id DESC) = 1
)
SELECT order_id, cart_status, export_status,
       CASE WHEN in_export IS NULL THEN 'cart_only' WHEN in_carts IS NULL THEN 'export_only'
            WHEN cart_status IS NOT DISTINCT FROM export_status THEN 'match' ELSE 'mismatch' END AS verdict,
       coalesce(cart_status = 'ABANDONED' AND export_status = 'COMPLETED', false) AS false_abandonment
FROM carts FULL JOIN exported USING (order_id)
