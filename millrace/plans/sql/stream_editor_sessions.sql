WITH paused AS (
    SELECT *,
        event_time >= lag(event_time) OVER (PARTITION BY "user" ORDER BY event_time)
            + INTERVAL 30 MINUTE AS opens
    FROM landed_events
    WHERE "user" IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY "user" ORDER BY event_time) AS number
    FROM paused
)
SELECT "user",
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (event_type = 'edit') AS edits,
    count(DISTINCT wiki) AS wikis,
    bool_or(is_bot) AS any_bot
FROM numbered
GROUP BY "user", number
