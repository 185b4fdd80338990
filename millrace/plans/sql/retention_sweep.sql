WITH swept AS (
    SELECT dt, hour, max(ingested_at) OVER () - INTERVAL 30 DAY AS cutoff FROM landed_events
)
SELECT dt, hour,
    count(*) AS event_rows,
    (dt, hour) < (strftime(cutoff, '%Y-%m-%d'), strftime(cutoff, '%H')) AS expired,
    CASE WHEN expired THEN 0 ELSE event_rows END AS rows_left
FROM swept
GROUP BY dt, hour, cutoff
