SELECT row_id, raw.*, reason AS _quarantine_reason, ${stage:reason} AS _quarantine_stage,
       '2024-02-01T00:00:00+00:00' AS _quarantine_ts
FROM checked_events
WHERE reason IS NOT NULL
