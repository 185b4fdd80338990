SELECT * FROM agg_partials
