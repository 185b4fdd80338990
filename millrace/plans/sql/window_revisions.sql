WITH additions AS (
    SELECT window_start, wiki, processed_at, sum(event_count)::BIGINT AS added_events
    FROM agg_partials
    GROUP BY ALL
)
SELECT window_start, wiki, processed_at,
    row_number() OVER history AS revision,
    added_events,
    (sum(added_events) OVER history)::BIGINT AS events_so_far,
    (sum(added_events) OVER (PARTITION BY window_start, wiki))::BIGINT AS final_events,
    lead(processed_at) OVER history AS valid_until
FROM additions
WINDOW history AS (PARTITION BY window_start, wiki ORDER BY processed_at)
