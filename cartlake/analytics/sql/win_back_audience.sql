WITH items AS (
    SELECT *, translate(customer_email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM valid_export WHERE customer_email <> ''
), chosen AS (
    FROM items WHERE order_status = 'ABANDONED'
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY order_timestamp DESC, row_id DESC) = 1
)
SELECT ${digest:address} AS shopper, order_id, order_timestamp AS abandoned_at,
       (SELECT count(DISTINCT product_id) FROM items i
        WHERE i.address = c.address AND i.order_id = c.order_id AND i.order_status = 'ABANDONED') AS products
FROM chosen c
WHERE NOT EXISTS (FROM items i WHERE i.address = c.address AND i.order_status = 'COMPLETED'
                                 AND i.order_timestamp >= c.order_timestamp)
  AND address NOT IN (SELECT address FROM items JOIN standard_requests USING (session_id)
                      WHERE kind IN ('ERASE', 'OPT_OUT'))
