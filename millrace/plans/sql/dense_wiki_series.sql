WITH grid AS (
    SELECT wiki, date_trunc('minute', as_of) - to_minutes(unnest(range(60))) AS start
    FROM (SELECT DISTINCT wiki, max(processed_at) OVER () AS as_of FROM agg_partials)
)
SELECT grid.wiki, start AS window_start,
    coalesce(sum(p.event_count) FILTER (p.window_start >= start), 0)::BIGINT AS event_count,
    coalesce(sum(p.edit_count) FILTER (p.window_start >= start), 0)::BIGINT AS edit_count,
    coalesce(sum(p.event_count), 0) / 15 AS moving_average
FROM grid
LEFT JOIN agg_partials p ON p.wiki = grid.wiki
    AND p.window_start >= start - INTERVAL 14 MINUTE AND p.window_start < start + INTERVAL 1 MINUTE
GROUP BY grid.wiki, start
