SELECT row_id, order_timestamp, raw.order_timestamp IS NOT NULL AND order_timestamp IS NULL AS failed
FROM checked_export
