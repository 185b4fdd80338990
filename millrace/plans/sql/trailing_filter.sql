SELECT * FROM agg_partials
WHERE window_start > (SELECT max(processed_at) FROM agg_partials) - INTERVAL 15 MINUTE
