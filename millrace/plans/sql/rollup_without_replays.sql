WITH marked AS (
    SELECT *, rank() OVER (PARTITION BY batch_id ORDER BY dt, hour) = 1 AS original
    FROM agg_partials
)
SELECT window_start, wiki,
    sum(COLUMNS('_count$|_changed$') * original::INT)::BIGINT,
    sum(event_count * (NOT original)::INT)::BIGINT AS replayed_events
FROM marked
GROUP BY ALL
