SELECT shard,
    count(*) AS record_count,
    min(arrival_ts) AS first_arrival,
    max(arrival_ts) AS last_arrival,
    (epoch_us(last_arrival) - epoch_us(first_arrival)) / 1e6 AS elapsed_seconds,
    60 * record_count / greatest(elapsed_seconds, 1e-6) AS events_per_minute
FROM raw_changes
GROUP BY ROLLUP (shard)
HAVING count(*) > 0
