WITH batched AS (
    SELECT * REPLACE ((row_number() OVER (ORDER BY row_id) - 1) // 500 + 1 AS batch_id),
           list_max(list_transform([${cart_values:raw}], lambda text: length(text))) AS longest
    FROM checked_events
), marked AS (
    SELECT *, max(longest) OVER (PARTITION BY batch_id) > 1000 AS failed,
           min(row_id) OVER (PARTITION BY batch_id, reason, order_status, order_date) AS first_row_id
    FROM batched
)
SELECT row_id, batch_id,
       if(failed, 'unhandled_batch_error:value too long',
          coalesce(reason, if(row_id = first_row_id, 'clean', 'duplicate'))) AS outcome,
       if(failed, 'batch_' || batch_id, ${stage:reason}) AS stage
FROM marked
