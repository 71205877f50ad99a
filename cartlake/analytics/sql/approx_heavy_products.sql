SELECT product_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM valid_export
WHERE order_status = 'ABANDONED'
GROUP BY product_id
QUALIFY 500 * estimated_rows >= total_rows
