SELECT split_part(object_key, '/', 1) AS zone,
    split_part(object_key, '/', 2)[4:] AS dt,
    split_part(object_key, '/', 3)[6:] AS hour,
    count(*) AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes = 0) AS empty_files,
    count(*) FILTER (size_bytes < 67108864) AS small_files,
    greatest(ceil(total_bytes / 67108864), 1)::BIGINT AS target_files,
    file_count > target_files AS needs_compaction,
    max(modified_at) AS last_modified
FROM lake_objects
WHERE regexp_full_match(object_key, '(events|agg)/dt=\d{4}-\d{2}-\d{2}/hour=\d{2}/[^/]*\.parquet')
GROUP BY 1, 2, 3
