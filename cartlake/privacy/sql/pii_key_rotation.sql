SELECT column_name, ${digest:text} AS old_digest, ${rotated_digest:text} AS new_digest, count(*) AS event_rows
FROM (SELECT unnest(['session_id', 'order_date']) AS column_name, unnest([session_id, ${time_text:order_date}]) AS text
      FROM kept_events)
GROUP BY column_name, text
