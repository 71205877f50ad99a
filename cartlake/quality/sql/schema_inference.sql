WITH cells AS (
    SELECT column_name, nullif(${trim:raw}, '') AS text
    FROM order_export UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    UNION ALL
    SELECT column_name, NULL FROM (DESCRIBE SELECT * EXCLUDE row_id FROM order_export)
)
SELECT column_name, count(text) AS filled_values,
       count(*) FILTER (lower(text) IN ('true', 'false', '1', '0')) AS boolean_values,
       count(${integer:text}) AS integer_values, count(${number:text}) AS number_values,
       count(${time:text}) AS time_values,
       CASE WHEN filled_values = 0 THEN 'text'
            WHEN 100 * boolean_values >= 95 * filled_values THEN 'boolean'
            WHEN 100 * integer_values >= 95 * filled_values THEN 'integer'
            WHEN 100 * number_values >= 95 * filled_values THEN 'number'
            WHEN 100 * time_values >= 95 * filled_values THEN 'time'
            ELSE 'text' END AS proposed_type
FROM cells
GROUP BY column_name
