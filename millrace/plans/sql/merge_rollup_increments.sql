WITH loads AS (
    SELECT *, greatest(5 - dense_rank() OVER (ORDER BY dt DESC, hour DESC), 1) AS number
    FROM agg_partials
)
SELECT window_start, wiki,
    sum(COLUMNS('_count$|_changed$'))::BIGINT,
    min(number) AS first_load,
    max(number) AS last_load,
    max(processed_at) AS updated_at
FROM loads
GROUP BY ALL
