WITH once AS (
    SELECT * FROM landed_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at, event_time, event_type NULLS FIRST, wiki, domain NULLS FIRST,
            title NULLS FIRST, "user" NULLS FIRST, is_bot, is_minor, namespace NULLS FIRST,
            length_old NULLS FIRST, length_new NULLS FIRST, bytes_changed NULLS FIRST
    ) = 1
), paired AS (
    SELECT *, lag(once) OVER (PARTITION BY wiki, title ORDER BY event_time, event_id) AS earlier
    FROM once
    WHERE event_type = 'edit' AND title IS NOT NULL
), reverts AS (
    SELECT * FROM paired
    WHERE earlier.length_old <> earlier.length_new AND earlier."user" <> "user"
        AND earlier.length_old = length_new AND earlier.length_new = length_old
)
SELECT wiki, title,
    least("user", earlier."user") AS user_a,
    greatest("user", earlier."user") AS user_b,
    count(*) FILTER ("user" < earlier."user") AS reverts_by_a,
    count(*) FILTER ("user" > earlier."user") AS reverts_by_b,
    min(event_time) AS first_revert,
    max(event_time) AS last_revert
FROM reverts
GROUP BY ALL
HAVING reverts_by_a >= 1 AND reverts_by_b >= 1 AND count(*) >= 3
