SELECT * EXCLUDE (_quarantine_reason, _quarantine_stage, _quarantine_ts),
       _quarantine_reason, coalesce(_quarantine_stage, ${stage:_quarantine_reason}) AS _quarantine_stage,
       coalesce(_quarantine_ts, '2024-02-01T00:00:00+00:00') AS _quarantine_ts
FROM (
    SELECT 'cart_events' AS source, row_id, raw.*, reason AS _quarantine_reason
    FROM checked_events WHERE reason IS NOT NULL
    UNION ALL BY NAME
    SELECT 'order_export' AS source, raw.*, reason AS _quarantine_reason FROM checked_export WHERE reason IS NOT NULL
    UNION ALL BY NAME
    SELECT 'quarantine_backlog' AS source, * FROM quarantine_backlog
)
