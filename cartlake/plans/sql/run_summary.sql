SELECT count(*) AS total_in,
       (SELECT count(*) FROM kept_events) AS total_out,
       count(reason) AS quarantined,
       count(*) - count(reason) - (SELECT count(*) FROM kept_events) AS duplicates
FROM checked_events
