WITH present AS (
    SELECT 'cart_events' AS source, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM cart_events) ON COLUMNS(*))
    UNION ALL
    SELECT 'cart_archive', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM cart_archive) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_export', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM order_export) ON COLUMNS(*))
), declared AS (
    SELECT source,
           unnest(['order_id', 'session_id', 'product_department', 'item_price', 'cart_action_count', 'order_status',
                   'order_date']) AS name,
           unnest(range(1, 8))::INT AS declared_position
    FROM (SELECT DISTINCT source FROM present)
)
SELECT source, name AS column_name,
       CASE WHEN declared_position IS NULL THEN 'undeclared' WHEN value IS NULL THEN 'absent' ELSE 'kept' END AS state,
       declared_position, coalesce(value, 0) AS non_null_values
FROM present FULL JOIN declared USING (source, name)
WHERE name <> 'row_id'
