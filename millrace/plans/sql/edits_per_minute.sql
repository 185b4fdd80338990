SELECT window_start, wiki, sum(COLUMNS('_count$|_changed$'))::BIGINT
FROM agg_partials
GROUP BY ALL
