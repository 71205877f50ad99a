SELECT row_id, ${event:e}, NULL::BIGINT AS change_id
FROM valid_events e ANTI JOIN deciding_changes USING (row_id)
UNION ALL
SELECT row_id, ${event:c}, change_id FROM deciding_changes c WHERE change_type <> 'DELETE' AND reason IS NULL
