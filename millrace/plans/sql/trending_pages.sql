WITH aged AS (
    SELECT *, epoch_us(max(ingested_at) OVER ()) - epoch_us(event_time) AS age FROM landed_events
), pages AS (
    SELECT wiki, title,
        count(DISTINCT event_id) FILTER (age >= 0 AND age < 3600e6) AS recent_edits,
        count(DISTINCT event_id) FILTER (age >= 3600e6 AND age < 7200e6) AS earlier_edits,
        recent_edits - earlier_edits AS rise
    FROM aged
    WHERE NOT is_bot AND event_type IN ('edit', 'new') AND title IS NOT NULL
    GROUP BY wiki, title
)
SELECT row_number() OVER (ORDER BY rise DESC, wiki, title) AS place, *
FROM pages
WHERE rise > 0
QUALIFY place <= 50
