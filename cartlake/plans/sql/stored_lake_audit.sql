WITH entries AS (
    SELECT load_id, product_department, 1 AS event, is_abandoned,
           NOT (regexp_full_match(session_id, '[0-9a-f]{64}') AND regexp_full_match(order_date, '[0-9a-f]{64}')) AS clear,
           order_id IS NULL OR session_id IS NULL OR order_date IS NULL OR item_price < 0 OR isnan(item_price)
               OR cart_action_count < 0 AS broken
    FROM stored_events
    UNION ALL BY NAME
    SELECT load_id, product_department, abandoned_count AS counted FROM stored_metrics
)
SELECT load_id, product_department, count(event) AS event_rows, count(*) FILTER (clear) AS unmasked_rows,
       count(*) FILTER (broken) AS invalid_rows, count(*) FILTER (is_abandoned) AS flagged_rows,
       coalesce(sum(counted), 0)::BIGINT AS abandoned_count,
       unmasked_rows = 0 AND invalid_rows = 0 AND flagged_rows = abandoned_count AS sound
FROM entries
GROUP BY load_id, product_department
