SELECT wiki, title,
    event_id AS last_event_id,
    event_time AS last_event_time,
    "user" AS last_user,
    length_new AS page_length,
    min(event_time) OVER page AS first_event_time,
    min(event_time) FILTER (event_type = 'new') OVER page AS created_at
FROM landed_events
WHERE event_type IN ('edit', 'new') AND title IS NOT NULL
WINDOW page AS (PARTITION BY wiki, title)
QUALIFY row_number() OVER (
    page ORDER BY event_time DESC, event_id DESC, length_new DESC NULLS LAST, "user" DESC NULLS LAST
) = 1
