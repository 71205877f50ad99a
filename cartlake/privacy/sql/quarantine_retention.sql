WITH dated AS (
    SELECT *, ${time:stamp} AS written
    FROM (SELECT *, ${trim:_quarantine_ts} AS stamp FROM ${checked:quarantine_backlog} OFFSET 0)
), remaining AS (
    SELECT *, coalesce(written < TIMESTAMP '2023-11-05 02:00:00' - INTERVAL 14 DAYS, true) AS is_masked
    FROM dated WHERE coalesce(written >= TIMESTAMP '2023-11-05 02:00:00' - INTERVAL 28 DAYS, true)
)
SELECT row_id, raw.order_id, if(is_masked, ${digest:session_id}, raw.session_id) AS session_id,
       raw.product_department, raw.item_price, raw.cart_action_count, raw.order_status,
       if(is_masked, ${digest:coalesce(${time_text:order_date}, ${trim:raw.order_date})}, raw.order_date) AS order_date,
       _quarantine_reason, _quarantine_stage, _quarantine_ts, is_masked
FROM remaining
