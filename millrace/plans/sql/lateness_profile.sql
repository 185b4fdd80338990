WITH once AS (
    SELECT * FROM landed_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at, event_time, event_type NULLS FIRST, wiki, domain NULLS FIRST,
            title NULLS FIRST, "user" NULLS FIRST, is_bot, is_minor, namespace NULLS FIRST,
            length_old NULLS FIRST, length_new NULLS FIRST, bytes_changed NULLS FIRST
    ) = 1
), timed AS (
    SELECT *, date_diff('second', date_trunc('minute', event_time), ingested_at) - 60 AS lateness
    FROM once
)
SELECT wiki,
    count(*) AS events,
    count(*) FILTER (event_time > ingested_at) AS dated_ahead,
    count(*) FILTER (lateness > 60) AS over_minute,
    count(*) FILTER (lateness > 600) AS over_ten_minutes,
    count(*) FILTER (lateness > 3600) AS over_hour,
    count(*) FILTER (lateness > 86400) AS over_day,
    max(lateness) AS max_lateness_s
FROM timed
GROUP BY ALL
