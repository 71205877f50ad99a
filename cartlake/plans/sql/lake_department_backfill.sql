SELECT renamed AS product_department, count(*) AS event_rows,
       count(*) FILTER (renamed IS DISTINCT FROM e.product_department) AS moved_in,
       count(*) FILTER (order_status = 'ABANDONED') AS abandoned_count
FROM (SELECT *, CASE product_department WHEN 'ELECTRONIC' THEN 'ELECTRONICS'
                                        WHEN 'HOME  & GARDEN' THEN 'HOME & GARDEN'
                                        WHEN 'NULL' THEN NULL
                                        ELSE product_department END AS renamed
      FROM kept_events) e
GROUP BY renamed
