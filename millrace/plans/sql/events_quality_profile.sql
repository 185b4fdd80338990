SELECT dt, hour,
    count(*) AS event_rows,
    count(*) FILTER ("user" IS NULL OR "user" = '') AS no_user,
    count(*) FILTER (title IS NULL OR title = '') AS no_title,
    count(*) FILTER (event_type IS NULL OR event_type = '') AS no_type,
    count(*) FILTER (wiki = domain) AS host_as_wiki,
    count(*) FILTER (event_type = 'edit' AND bytes_changed IS NULL) AS edits_without_bytes,
    count(*) FILTER (strftime(event_time, '%Y-%m-%d') <> dt) AS other_day
FROM landed_events
GROUP BY ALL
