"""Reports on ingested events, partial aggregates and ingestion logs."""
