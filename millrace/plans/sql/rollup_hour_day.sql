WITH minutes AS (
    SELECT window_start, wiki, sum(COLUMNS('_count$|_changed$')) FROM agg_partials GROUP BY ALL
    UNION ALL
    SELECT window_start, NULL, sum(COLUMNS('_count$|_changed$')) FROM agg_partials GROUP BY ALL
)
SELECT grain, date_trunc(grain, window_start)::TIMESTAMP AS period_start, wiki,
    sum(COLUMNS('_count$|_changed$'))::BIGINT,
    count(*) AS active_minutes,
    max(event_count)::BIGINT AS peak_events,
    first(window_start ORDER BY event_count DESC, window_start) AS peak_minute
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM minutes)
GROUP BY ALL
