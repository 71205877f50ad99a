SELECT row_id, order_id, ${digest:session_id} AS session_id, ${digest:customer_email} AS customer_email, product_id,
       product_department, quantity, unit_price, is_gift, ship_date, order_status, order_timestamp,
       order_status IS NOT DISTINCT FROM 'ABANDONED' AS is_abandoned
FROM (SELECT *, (row_number() OVER (ORDER BY row_id) - 1) // 5000 AS batch FROM checked_export)
WHERE reason IS NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY batch, order_id, product_id, order_status, order_timestamp)
