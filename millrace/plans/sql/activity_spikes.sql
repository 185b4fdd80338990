WITH minutes AS (
    SELECT wiki, window_start, sum(COLUMNS('^(event|bot)_count$'))::BIGINT
    FROM agg_partials
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(event_count) OVER (
        PARTITION BY wiki ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW
    ), 0)::BIGINT AS prior_events
    FROM minutes
)
SELECT *, 60 * event_count / nullif(prior_events, 0) AS spike_ratio
FROM compared
WHERE event_count >= 10 AND 12 * event_count > prior_events
