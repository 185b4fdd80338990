SELECT dt, hour, window_start, wiki,
    sum(COLUMNS('_count$|_changed$'))::BIGINT,
    count(*) AS batches,
    max(processed_at) AS processed_at
FROM agg_partials
WHERE [dt, hour] < (SELECT max([dt, hour]) FROM agg_partials)
GROUP BY ALL
