WITH members AS (
    SELECT *, date_trunc('minute', window_start) - to_minutes(unnest(range(15))) AS span_start
    FROM agg_partials
)
SELECT span_start,
    row_number() OVER (PARTITION BY span_start ORDER BY sum(event_count) DESC, wiki) AS place,
    wiki,
    sum(event_count)::BIGINT AS events
FROM members
GROUP BY span_start, wiki
QUALIFY place <= 10
