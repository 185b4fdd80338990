"""Producer jobs that convert captured feed text into keyed records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace import ingest
from millrace.operators.batches import MAX_RECORDS
from millrace.session import new_work_dir
from millrace.sources import keyed_log, sse
from millrace.sources.tables import read_table
from millrace.storage.lake import Lake


def sse_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse captured server-sent event (SSE) lines into events."""
    return sse.parse(read_table(spark, data_dir, "feed_lines"))


def take_events(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """Return the first `limit` parseable events from a captured feed."""
    return sse.take(read_table(spark, data_dir, "feed_lines"), limit)


def produce_keyed_records(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Write captured events to a log keyed by wiki, and read the log back."""
    log_dir = log_dir or new_work_dir(spark, "log")
    keyed_log.produce(read_table(spark, data_dir, "feed_lines"), log_dir)
    return keyed_log.read(spark, log_dir).selectExpr(
        "line_id",
        "key AS partition_key",
        "key_position",
        "string(value) AS record_json",
    )


def consume_keyed_log(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write captured events to a keyed log, consume it into the lake, and return the rollup."""
    log_dir = new_work_dir(spark, "log")
    lake = Lake(spark, lake_dir)
    keyed_log.produce(read_table(spark, data_dir, "feed_lines"), log_dir)
    ingest.load_records(keyed_log.assign_batches(keyed_log.read(spark, log_dir)), lake)
    return lake.rollup()


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stream record's partition key, and flag records sent with a different key."""
    return keyed_log.to_key_value(
        read_table(spark, data_dir, "raw_changes")
    ).selectExpr(
        "seq",
        "key AS partition_key",
        "key != partition_key AS misrouted",
        "string(value) AS record_json",
    )


def backfill_batches(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    chunk_size: int = MAX_RECORDS,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Backfill the lake from a captured feed in chunks, and return a summary of each chunk."""
    lines = read_table(spark, data_dir, "feed_lines")
    return ingest.backfill(
        lines, Lake(spark, lake_dir), chunk_size, processed_at
    ).selectExpr("batch_no AS chunk_no", "batch_id", "processed_at", *ingest.RUN_COUNTS)
