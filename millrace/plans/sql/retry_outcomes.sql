SELECT consumer, shard, first_seq,
    count(*) AS attempts,
    count(error_type) AS failures,
    first(error_type ORDER BY processed_at, run_id) FILTER (error_type IS NOT NULL) AS first_error,
    CASE
        WHEN last(error_type ORDER BY processed_at, run_id) IS NULL THEN 'recovered'
        WHEN failures >= 6 THEN 'abandoned'
        ELSE 'pending'
    END AS outcome,
    (epoch_us(max(processed_at)) - epoch_us(min(processed_at))) // 1000 AS blocked_ms,
    last(record_count ORDER BY processed_at, run_id) AS last_record_count
FROM (SELECT DISTINCT * FROM consumer_runs)
GROUP BY consumer, shard, first_seq
HAVING failures > 0
