SELECT dt, hour, batch_id,
    row_number() OVER (
        PARTITION BY dt, hour, batch_id ORDER BY event_count DESC, window_start, wiki
    ) AS place,
    window_start, wiki, event_count, edit_count, bot_count
FROM agg_partials
QUALIFY place <= 3
