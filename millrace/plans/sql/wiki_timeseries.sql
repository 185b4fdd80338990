SELECT window_start, sum(COLUMNS('^(event|edit|bot)_count$'))::BIGINT
FROM agg_partials
WHERE wiki = 'enwiki'
GROUP BY ALL
ORDER BY window_start DESC
LIMIT 60
