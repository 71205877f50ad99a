SELECT time_bucket(INTERVAL 15 MINUTES, arrived_at) - to_minutes(earlier) AS period_start, count(*) AS events,
       count(*) FILTER (reason = 'schema_dtype_mismatch') AS type_rejects,
       count(*) FILTER (reason = 'missing_required_identifier') AS missing_rejects,
       count(*) FILTER (reason = 'negative_numeric_value') AS negative_rejects,
       count(reason) / count(*) AS reject_rate, 4 * count(reason) > count(*) AS alert
FROM (SELECT arrived_at, reason, unnest([0, 15, 30, 45]) AS earlier FROM checked_feed)
GROUP BY period_start
