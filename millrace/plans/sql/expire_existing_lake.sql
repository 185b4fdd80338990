WITH hours AS (
    SELECT dt, hour, count(*) FILTER (is_event) AS events, count(*) FILTER (NOT is_event) AS partial_rows,
        (SELECT max(ingested_at) - INTERVAL 30 DAY FROM landed_events) AS cutoff
    FROM (SELECT dt, hour, true AS is_event FROM landed_events UNION ALL SELECT dt, hour, false FROM agg_partials)
    GROUP BY dt, hour)
SELECT dt, hour,
    events > 0 AND (dt, hour) < (strftime(cutoff, '%Y-%m-%d'), strftime(cutoff, '%H')) AS expired,
    events AS events_before, if(expired, 0, events) AS events_after, events AS events_in_files, partial_rows
FROM hours
