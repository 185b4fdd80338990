WITH breaches AS (
    SELECT consumer, date_trunc('minute', processed_at) AS start,
        max(floor((epoch_us(processed_at) - epoch_us(newest_arrival_ts)) / 1000)::BIGINT) AS lag_ms
    FROM consumer_runs
    GROUP BY ALL
    HAVING lag_ms > 60000
), series AS (
    SELECT *, start - to_minutes(row_number() OVER (PARTITION BY consumer ORDER BY start)) AS anchor
    FROM breaches
)
SELECT consumer,
    min(start) AS first_minute,
    max(start) AS last_minute,
    min(start) + INTERVAL 3 MINUTE AS raised_at,
    max(lag_ms) AS peak_lag_ms,
    max(start) = (SELECT date_trunc('minute', max(processed_at)) FROM consumer_runs) AS ongoing
FROM series
GROUP BY consumer, anchor
HAVING count(*) >= 3
