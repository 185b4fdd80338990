WITH once AS (
    SELECT * FROM landed_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, event_time, event_type NULLS FIRST, wiki,
        domain NULLS FIRST, title NULLS FIRST, "user" NULLS FIRST, is_bot, is_minor, namespace NULLS FIRST,
        length_old NULLS FIRST, length_new NULLS FIRST, bytes_changed NULLS FIRST) = 1),
signed(window_start, wiki, events, edits, new_pages, bots, total, absolute, is_target) AS (
    SELECT date_trunc('minute', event_time), wiki, 1, (event_type IS NOT DISTINCT FROM 'edit')::INT,
        (event_type IS NOT DISTINCT FROM 'new')::INT, is_bot::INT, coalesce(bytes_changed, 0),
        abs(coalesce(bytes_changed, 0)::HUGEINT), true
    FROM once
    UNION ALL
    SELECT window_start, wiki, -event_count, -edit_count, -new_page_count, -bot_count,
        -total_bytes_changed::HUGEINT, -abs_bytes_changed::HUGEINT, false
    FROM agg_partials)
SELECT window_start, wiki, sum(events)::BIGINT AS event_count, sum(edits)::BIGINT AS edit_count,
    sum(new_pages)::BIGINT AS new_page_count, sum(bots)::BIGINT AS bot_count,
    try_cast(sum(total) AS BIGINT) AS total_bytes_changed, try_cast(sum(absolute) AS BIGINT) AS abs_bytes_changed,
    sum(if(is_target, 0, -events))::BIGINT AS events_before, sum(if(is_target, events, 0))::BIGINT AS events_after
FROM signed
WHERE window_start >= (SELECT max(ingested_at) - INTERVAL 30 DAY FROM landed_events)
GROUP BY window_start, wiki
HAVING [sum(events), sum(edits), sum(new_pages), sum(bots), sum(total), sum(absolute)] != [0, 0, 0, 0, 0, 0]
