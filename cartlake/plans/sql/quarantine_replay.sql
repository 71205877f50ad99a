SELECT row_id, fixed_columns, 'recovered' AS outcome, ${masked_values:r} FROM fixed_backlog r WHERE reason IS NULL
UNION ALL BY NAME
SELECT row_id, fixed_columns, reason AS outcome FROM fixed_backlog WHERE reason IS NOT NULL
