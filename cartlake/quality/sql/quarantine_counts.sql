SELECT ${stage:reason} AS _quarantine_stage, reason AS _quarantine_reason, count(*) AS rejected_rows,
       count(*) / (SELECT count(*) FROM cart_events) AS share_of_input
FROM checked_events
WHERE reason IS NOT NULL
GROUP BY reason
