SELECT event_time, wiki, title, "user", bytes_changed
FROM landed_events
WHERE dt = (SELECT strftime(max(ingested_at), '%Y-%m-%d') FROM landed_events)
ORDER BY abs(bytes_changed::HUGEINT) DESC NULLS LAST, event_id, ingested_at, event_time, wiki,
    title NULLS FIRST, "user" NULLS FIRST, bytes_changed NULLS FIRST
LIMIT 20
