WITH once AS (
    SELECT * FROM landed_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at, event_time, event_type NULLS FIRST, wiki, domain NULLS FIRST,
            title NULLS FIRST, "user" NULLS FIRST, is_bot, is_minor, namespace NULLS FIRST,
            length_old NULLS FIRST, length_new NULLS FIRST, bytes_changed NULLS FIRST
    ) = 1
)
SELECT wiki,
    row_number() OVER (PARTITION BY wiki ORDER BY count(*) DESC, title) AS place,
    title,
    count(*) AS edits,
    count(DISTINCT "user") AS editors,
    count(*) FILTER (is_bot) AS bot_edits,
    coalesce(sum(bytes_changed), 0)::BIGINT AS net_bytes
FROM once
WHERE event_type IN ('edit', 'new') AND title IS NOT NULL
GROUP BY wiki, title
QUALIFY place <= 10
