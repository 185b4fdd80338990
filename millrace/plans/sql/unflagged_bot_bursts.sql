WITH once AS (
    SELECT * FROM landed_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at, event_time, event_type NULLS FIRST, wiki, domain NULLS FIRST,
            title NULLS FIRST, "user" NULLS FIRST, is_bot, is_minor, namespace NULLS FIRST,
            length_old NULLS FIRST, length_new NULLS FIRST, bytes_changed NULLS FIRST
    ) = 1
), bursts AS (
    SELECT "user", event_time,
        count(*) OVER (
            PARTITION BY "user" ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING
        ) AS burst
    FROM once
    WHERE NOT is_bot AND "user" IS NOT NULL
)
SELECT "user",
    max(burst) AS peak_burst,
    first(event_time ORDER BY burst DESC, event_time) AS peak_at,
    count(*) FILTER (burst >= 10) AS burst_events,
    count(*) AS events
FROM bursts
GROUP BY ALL
HAVING peak_burst >= 10
