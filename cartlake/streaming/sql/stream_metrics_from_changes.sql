WITH counting AS (
    SELECT product_department, true AS at_start, row_id NOT IN (SELECT row_id FROM deciding_changes) AS at_end
    FROM valid_events WHERE order_status = 'ABANDONED'
    UNION ALL
    SELECT product_department, false, true
    FROM deciding_changes WHERE change_type <> 'DELETE' AND reason IS NULL AND order_status = 'ABANDONED'
)
SELECT product_department, count(*) FILTER (at_start) AS initial_count, count(*) FILTER (at_end) AS abandoned_count
FROM counting
GROUP BY ALL
