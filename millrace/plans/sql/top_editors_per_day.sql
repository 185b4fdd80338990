WITH once AS (
    SELECT * FROM landed_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at, event_time, event_type NULLS FIRST, wiki, domain NULLS FIRST,
            title NULLS FIRST, "user" NULLS FIRST, is_bot, is_minor, namespace NULLS FIRST,
            length_old NULLS FIRST, length_new NULLS FIRST, bytes_changed NULLS FIRST
    ) = 1
)
SELECT strftime(event_time, '%Y-%m-%d') AS event_day, is_bot,
    row_number() OVER (PARTITION BY event_day, is_bot ORDER BY count(*) DESC, "user") AS place,
    "user",
    count(*) AS events,
    count(DISTINCT wiki) AS wikis,
    coalesce(sum(abs(bytes_changed)), 0)::BIGINT AS abs_bytes_changed,
    count(*) / sum(count(*)) OVER (PARTITION BY event_day, is_bot) AS event_share
FROM once
WHERE "user" IS NOT NULL
GROUP BY event_day, is_bot, "user"
QUALIFY place <= 20
