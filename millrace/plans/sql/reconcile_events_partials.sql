WITH both_zones AS (
    SELECT date_trunc('minute', event_time) AS window_start, wiki, event_id FROM landed_events
    UNION ALL BY NAME
    SELECT window_start, wiki, event_count FROM agg_partials
)
SELECT window_start, wiki,
    count(event_id) AS event_rows,
    count(DISTINCT event_id) AS distinct_ids,
    coalesce(sum(event_count), 0)::BIGINT AS partial_events,
    CASE
        WHEN count(event_count) = 0 THEN 'only_events'
        WHEN event_rows = 0 THEN 'only_partials'
        WHEN event_rows > partial_events THEN 'more_events'
        WHEN event_rows < partial_events THEN 'more_partials'
        ELSE 'match'
    END AS status
FROM both_zones
GROUP BY window_start, wiki
