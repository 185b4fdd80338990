WITH recent AS (
    SELECT sum(bot_count) AS bots, sum(event_count) AS everyone
    FROM agg_partials
    WHERE window_start > (SELECT max(processed_at) FROM agg_partials) - INTERVAL 1 HOUR
)
SELECT bots::BIGINT AS bot_events,
    (everyone - bots)::BIGINT AS human_events,
    ((2000 * bots + everyone) // nullif(2 * everyone, 0))::DOUBLE / 1000 AS bot_share
FROM recent
