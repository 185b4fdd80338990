WITH minutes AS (
    SELECT consumer, date_trunc('minute', processed_at) AS period_start,
        max(floor((epoch_us(processed_at) - epoch_us(newest_arrival_ts)) / 1000)::BIGINT) AS max_lag_ms,
        max_lag_ms > 60000 AS breaching
    FROM consumer_runs
    WHERE newest_arrival_ts IS NOT NULL
    GROUP BY consumer, period_start
)
SELECT *, 3 = (
    SELECT count(*) FROM minutes other
    WHERE other.consumer = minutes.consumer AND other.breaching
        AND date_diff('minute', other.period_start, minutes.period_start) BETWEEN 0 AND 2
) AS in_alarm
FROM minutes
