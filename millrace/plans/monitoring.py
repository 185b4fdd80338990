"""Alarms and reports on ingestion health and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import health, listings, networks, quality
from millrace.operators.enrich import valid_events
from millrace.sources.tables import read_table


def lag_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes where consumer lag has exceeded one minute for three consecutive minutes."""
    return health.evaluate_lag_alarm(read_table(spark, data_dir, "consumer_runs"))


def error_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag five-minute periods with at least one failed consumer invocation."""
    return health.evaluate_error_alarm(read_table(spark, data_dir, "consumer_runs"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failed batch as recovered, still retrying or abandoned."""
    return health.summarize_retry_outcomes(read_table(spark, data_dir, "consumer_runs"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages where no connection received data for over 30 seconds."""
    return health.find_feed_gaps(read_table(spark, data_dir, "feed_lines"))


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute records per minute for each shard and for the whole stream."""
    return health.compute_ingest_rate(read_table(spark, data_dir, "raw_changes"))


def shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-minute load skew across shards and partition keys."""
    return health.compute_shard_load(read_table(spark, data_dir, "raw_changes"))


def out_of_order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of event-time order records arrive, per partition key."""
    return health.compute_out_of_order_stats(
        valid_events(read_table(spark, data_dir, "raw_changes"))
    )


def redelivery_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batches that share events and therefore must be corrected together."""
    return networks.find_redelivery_clusters(
        valid_events(read_table(spark, data_dir, "raw_changes"))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track schema drift by listing payload fields and types, and when each was seen."""
    return quality.profile_payload_schema(read_table(spark, data_dir, "raw_changes"))


def events_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and suspicious values in each landed partition."""
    return quality.profile_partitions(read_table(spark, data_dir, "landed_events"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per wiki that a lateness cutoff of 1 minute, 10 minutes, 1 hour or 1 day would drop."""
    return quality.compute_lateness(read_table(spark, data_dir, "landed_events"))


def duplicate_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the number and delay of redelivered events per wiki."""
    return quality.compute_redelivery_stats(
        read_table(spark, data_dir, "landed_events")
    )


def reconcile_events_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where counts differ between landed events and partial aggregates."""
    events = read_table(spark, data_dir, "landed_events")
    partials = read_table(spark, data_dir, "agg_partials")
    return quality.reconcile(events, partials)


def small_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions in a file listing that are candidates for compaction."""
    return listings.detect_small_files(read_table(spark, data_dir, "lake_objects"))


def unpaired_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches in a file listing that were partially written or span multiple hourly partitions."""
    return listings.find_unpaired_batches(read_table(spark, data_dir, "lake_objects"))
