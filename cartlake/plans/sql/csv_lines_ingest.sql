WITH split AS (
    SELECT line_id, file_name,
           regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^,"]*)){7}') AS well_formed,
           list_transform(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                          lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM cart_file_lines
    WHERE file_format = 'csv' AND ${trim:line_text} <> ''
      AND line_text <> 'order_id,session_id,product_department,item_price,cart_action_count,order_status,order_date'
), records AS (
    SELECT line_id, file_name, well_formed, f[1] AS order_id, f[2] AS session_id, f[3] AS product_department,
           f[4] AS item_price, f[5] AS cart_action_count, f[6] AS order_status, f[7] AS order_date
    FROM split
), lines AS (
    SELECT *, if(well_formed, coalesce(reason, 'valid'), 'malformed_record') AS outcome FROM ${checked:records}
)
SELECT line_id, file_name, outcome, ${cart_values:lines} FROM lines WHERE outcome = 'valid'
UNION ALL BY NAME
SELECT line_id, file_name, outcome FROM lines WHERE outcome <> 'valid'
