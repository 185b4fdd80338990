SELECT consumer,
    time_bucket(INTERVAL 300 SECOND, processed_at, TIMESTAMP '1970-01-01') AS period_start,
    count(*) AS runs,
    count(error_type) AS errors,
    count(error_type) > 0 AS in_alarm
FROM (SELECT DISTINCT * FROM consumer_runs)
GROUP BY ALL
