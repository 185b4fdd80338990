WITH once AS (
    SELECT * FROM landed_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at, event_time, event_type NULLS FIRST, wiki, domain NULLS FIRST,
            title NULLS FIRST, "user" NULLS FIRST, is_bot, is_minor, namespace NULLS FIRST,
            length_old NULLS FIRST, length_new NULLS FIRST, bytes_changed NULLS FIRST
    ) = 1
)
SELECT event_id, wiki, title, event_time,
    lag(event_id) OVER history AS previous_event_id,
    length_old - lag(length_new) OVER history AS missing_bytes
FROM once
WHERE event_type IN ('edit', 'new') AND title IS NOT NULL
WINDOW history AS (PARTITION BY wiki, title ORDER BY event_time, event_id)
QUALIFY event_type = 'edit' AND missing_bytes <> 0
