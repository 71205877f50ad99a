WITH objects AS (
    SELECT line_id, file_name, if(json_valid(line_text) AND trim(line_text) LIKE '{%', line_text, NULL) AS object
    FROM cart_file_lines
    WHERE file_format = 'json' AND ${trim:line_text} <> ''
), records AS (
    SELECT line_id, file_name, object IS NOT NULL AS well_formed,
           object ->> 'order_id' AS order_id, object ->> 'session_id' AS session_id,
           object ->> 'product_department' AS product_department, object ->> 'item_price' AS item_price,
           object ->> 'cart_action_count' AS cart_action_count, object ->> 'order_status' AS order_status,
           object ->> 'order_date' AS order_date
    FROM objects
), lines AS (
    SELECT *, if(well_formed, coalesce(reason, 'valid'), 'malformed_record') AS outcome FROM ${checked:records}
)
SELECT line_id, file_name, outcome, ${cart_values:lines} FROM lines WHERE outcome = 'valid'
UNION ALL BY NAME
SELECT line_id, file_name, outcome FROM lines WHERE outcome <> 'valid'
