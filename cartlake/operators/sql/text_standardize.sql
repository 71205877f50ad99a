SELECT row_id, ${trim:session_id} AS session_id, ${label:product_department} AS product_department,
       ${label:order_status} AS order_status, ${label:order_status} IS NOT DISTINCT FROM 'ABANDONED' AS is_abandoned
FROM cart_events
