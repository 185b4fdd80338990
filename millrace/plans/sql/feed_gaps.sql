WITH lines AS (
    SELECT *,
        lag(received_at) OVER (ORDER BY received_at, line_id) AS gap_start,
        min(received_at) OVER (PARTITION BY connection_id) AS connected_at
    FROM feed_lines
)
SELECT gap_start,
    received_at AS gap_end,
    (epoch_us(received_at) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    connection_id AS resumed_connection_id,
    connected_at = received_at AS reconnected
FROM lines
WHERE received_at > gap_start + INTERVAL 30 SECOND
