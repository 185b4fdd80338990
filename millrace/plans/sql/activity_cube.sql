WITH once AS (
    SELECT * FROM landed_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at, event_time, event_type NULLS FIRST, wiki, domain NULLS FIRST,
            title NULLS FIRST, "user" NULLS FIRST, is_bot, is_minor, namespace NULLS FIRST,
            length_old NULLS FIRST, length_new NULLS FIRST, bytes_changed NULLS FIRST
    ) = 1
)
SELECT grouping(wiki, event_type, namespace)::BIGINT AS rolled_up, wiki, event_type, namespace,
    count(*) AS events,
    count(*) FILTER (is_bot) AS bot_events,
    count(*) FILTER (is_minor) AS minor_events,
    count(DISTINCT "user") AS editors,
    coalesce(sum(bytes_changed) FILTER (bytes_changed > 0), 0)::BIGINT AS bytes_added,
    coalesce(-sum(bytes_changed) FILTER (bytes_changed < 0), 0)::BIGINT AS bytes_removed
FROM once
GROUP BY CUBE (wiki, event_type, namespace)
HAVING count(*) > 0
