WITH versions AS (
    SELECT * EXCLUDE (ingested_at, dt, hour),
        count(*) AS copies, min(ingested_at) AS first_at, max(ingested_at) AS last_at
    FROM landed_events
    GROUP BY ALL
), ids AS (
    SELECT wiki, event_id, sum(copies) AS copies, count(*) AS versions,
        (epoch_us(max(last_at)) - epoch_us(min(first_at))) // 1000000 AS gap
    FROM versions
    GROUP BY ALL
)
SELECT wiki,
    sum(copies)::BIGINT AS event_rows,
    count(*) AS distinct_ids,
    count(*) FILTER (copies > 1) AS repeated_ids,
    count(*) FILTER (versions > 1) AS conflicting_ids,
    (event_rows - distinct_ids) / distinct_ids AS overcount,
    max(gap) AS max_repeat_gap_s
FROM ids
GROUP BY wiki
