FROM quarantine_backlog
UNION ALL
SELECT row_id, raw.*, reason, ${stage:reason}, unnest(['2024-02-01T00:00:00+00:00', '2024-02-02T00:00:00+00:00'])
FROM checked_events
WHERE reason IS NOT NULL
