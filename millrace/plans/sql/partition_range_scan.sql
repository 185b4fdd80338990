WITH hours AS (
    SELECT date_trunc('hour', as_of) - to_hours(unnest(range(24))) AS start
    FROM (SELECT max(ingested_at) AS as_of FROM landed_events)
)
SELECT event_id, event_time, event_type, wiki, title, bytes_changed, dt, hour
FROM landed_events
JOIN hours ON dt = strftime(start, '%Y-%m-%d') AND hour = strftime(start, '%H')
WHERE start >= TIMESTAMP '2024-01-01'
