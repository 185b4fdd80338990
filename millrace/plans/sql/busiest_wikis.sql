SELECT wiki, sum(event_count)::BIGINT AS events
FROM agg_partials
WHERE window_start > (SELECT max(processed_at) FROM agg_partials) - INTERVAL 15 MINUTE
GROUP BY ALL
ORDER BY events DESC, wiki
LIMIT 10
