WITH once AS (
    SELECT * FROM landed_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at, event_time, event_type NULLS FIRST, wiki, domain NULLS FIRST,
            title NULLS FIRST, "user" NULLS FIRST, is_bot, is_minor, namespace NULLS FIRST,
            length_old NULLS FIRST, length_new NULLS FIRST, bytes_changed NULLS FIRST
    ) = 1
), widths AS (
    SELECT *, unnest([10, 60, 420])::BIGINT AS window_seconds FROM once
)
SELECT window_seconds,
    time_bucket(to_seconds(window_seconds), event_time, TIMESTAMP '1970-01-01') AS window_start,
    wiki,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'edit') AS edit_count,
    count(*) FILTER (event_type = 'new') AS new_page_count,
    count(*) FILTER (is_bot) AS bot_count,
    coalesce(sum(bytes_changed), 0)::BIGINT AS total_bytes_changed,
    coalesce(sum(abs(bytes_changed)), 0)::BIGINT AS abs_bytes_changed
FROM widths
GROUP BY ALL
