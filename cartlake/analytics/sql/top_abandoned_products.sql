WITH items AS (
    FROM valid_export WHERE order_status = 'ABANDONED'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id, product_id, order_timestamp)
), products AS (
    SELECT product_department, product_id, count(*) AS abandoned_count, count(DISTINCT order_id) AS orders,
           coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(38, 2) AS abandoned_value
    FROM items GROUP BY ALL
)
SELECT product_department,
       (row_number() OVER (PARTITION BY product_department
                           ORDER BY abandoned_value DESC, abandoned_count DESC, product_id))::INT AS rank,
       product_id, abandoned_count, orders, abandoned_value
FROM products
QUALIFY rank <= 10
