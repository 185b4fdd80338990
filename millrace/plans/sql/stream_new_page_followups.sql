SELECT made.wiki, made.title,
    made."user" AS creator,
    made.event_time AS created_at,
    count(DISTINCT edit.event_id) AS followups,
    min(edit.event_time) AS first_followup_at
FROM landed_events made
LEFT JOIN landed_events edit ON edit.event_type = 'edit'
    AND edit.wiki = made.wiki AND edit.title = made.title AND edit."user" <> made."user"
    AND edit.event_time BETWEEN made.event_time AND made.event_time + INTERVAL 1 HOUR
WHERE made.event_type = 'new' AND made.title IS NOT NULL AND made."user" IS NOT NULL
GROUP BY ALL
