WITH keys AS (
    SELECT shard, date_trunc('minute', arrival_ts) AS period_start, partition_key,
        count(*) AS records,
        coalesce(sum(strlen(payload)), 0) AS size
    FROM raw_changes
    GROUP BY ALL
)
SELECT shard, period_start,
    sum(records)::BIGINT AS record_count,
    sum(size)::BIGINT AS payload_bytes,
    count(*) AS key_count,
    first(partition_key ORDER BY records DESC, partition_key) AS top_key,
    max(records) / sum(records) AS top_key_share,
    sum(records) / sum(sum(records)) OVER (PARTITION BY period_start) AS shard_share
FROM keys
GROUP BY shard, period_start
