WITH batches AS (
    SELECT right(object_key, 24)[:16] AS batch_id,
        count(*) FILTER (object_key LIKE 'events/%') AS event_files,
        count(*) FILTER (object_key LIKE 'agg/%') AS agg_files,
        count(DISTINCT string_split(object_key, '/')[2:3]) AS hour_count,
        max(modified_at) AS last_modified
    FROM lake_objects
    WHERE starts_with(split_part(object_key, '/', 4), split_part(object_key, '/', 1))
        AND regexp_full_match(
            object_key,
            '(events|agg)/dt=\d{4}-\d{2}-\d{2}/hour=\d{2}/(events|agg)-[0-9a-f]{16}\.parquet'
        )
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN agg_files = 0 THEN 'no_partials'
        WHEN event_files = 0
            AND last_modified > (SELECT max(modified_at) FROM lake_objects) - INTERVAL 30 DAY
            THEN 'no_events'
        WHEN hour_count > 1 THEN 'replayed'
    END AS problem
FROM batches
WHERE problem IS NOT NULL
