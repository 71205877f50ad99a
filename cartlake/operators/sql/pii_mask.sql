SELECT row_id, ${digest:session_id} AS session_id,
       ${digest:coalesce(${time_text:order_date}, ${trim:raw.order_date})} AS order_date
FROM checked_events
