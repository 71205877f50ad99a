SELECT row_id, ${digest:${trim:customer_email}} AS customer_email FROM order_export
