WITH batched AS (
    SELECT * REPLACE ((row_number() OVER (PARTITION BY run_number ORDER BY row_id) - 1) // size + 1 AS batch_id),
           list_max(list_transform([${cart_values:raw}], lambda text: length(text))) > max_length AS too_long
    FROM checked_events, (VALUES (1, 5000, NULL), (2, 500, 1000)) runs (run_number, size, max_length)
), marked AS (
    SELECT *, bool_or(too_long) OVER (PARTITION BY run_number, batch_id) AS failed,
           min(row_id) OVER (PARTITION BY run_number, batch_id, reason, order_status, order_date) AS first_row_id
    FROM batched
)
SELECT run_number, batch_id,
       if(failed, 'unhandled_batch_error:value too long',
          coalesce(reason, if(row_id = first_row_id, 'clean', 'duplicate'))) AS outcome,
       if(failed, 'batch_' || batch_id, ${stage:reason}) AS stage, count(*) AS row_count
FROM marked
GROUP BY ALL
