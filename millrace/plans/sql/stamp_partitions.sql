SELECT seq, batch_no, ingested_at,
    strftime(ingested_at, '%Y-%m-%d') AS dt,
    strftime(ingested_at, '%H') AS hour
FROM (SELECT *, max(arrival_ts) OVER (PARTITION BY batch_no) AS ingested_at FROM raw_changes)
