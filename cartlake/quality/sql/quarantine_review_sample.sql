SELECT row_id, reason, product_department, count(*) OVER (PARTITION BY reason, product_department) AS stratum_rows,
       stratum_rows / least(stratum_rows, 20) AS weight
FROM checked_events
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reason, product_department ORDER BY sha256(row_id::VARCHAR)) <= 20
