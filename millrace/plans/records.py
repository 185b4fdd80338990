"""Batch jobs over raw stream records: individual consumer stages and the end-to-end dashboard pipeline."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace import ingest
from millrace.analytics import dashboards
from millrace.operators import batches, dedup
from millrace.operators.batches import BATCH_COUNTS, WINDOW_SECONDS
from millrace.operators.enrich import IS_MALFORMED, IS_OBJECT, enrich, valid_events
from millrace.operators.measures import MEASURE_INPUT_COLUMNS
from millrace.operators.ranking import latest
from millrace.schemas import EVENT, EVENT_CONTENT_COLUMNS, LANDING_HOUR, PARTIAL
from millrace.sources.tables import read_table
from millrace.storage import catalog
from millrace.storage.lake import Lake


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the loosely typed fields of each JSON object to integers, booleans and timestamps."""
    typed_df = enrich(read_table(spark, data_dir, "raw_changes")).filter(IS_OBJECT)
    return typed_df.select(
        "seq",
        "event_time",
        "is_bot",
        "is_minor",
        "namespace",
        "length_old",
        "length_new",
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed records to the events schema, including those that fail validation."""
    records = read_table(spark, data_dir, "raw_changes")
    events = enrich(records).filter(f"NOT {IS_MALFORMED}")
    return batches.with_ingestion_time(events, records).select("seq", *EVENT)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation rule each record fails; `reason` is null for valid records."""
    return enrich(read_table(spark, data_dir, "raw_changes")).select(
        "seq", "batch_no", "reason"
    )


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that pass validation, including duplicates."""
    return valid_events(read_table(spark, data_dir, "raw_changes")).select(
        "seq", "batch_no", *EVENT_CONTENT_COLUMNS
    )


def stamp_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's landing partition from its batch's processing time."""
    records = read_table(spark, data_dir, "raw_changes")
    timestamped_df = batches.with_ingestion_time(records, records)
    return timestamped_df.select("seq", "batch_no", "ingested_at", *LANDING_HOUR)


def dedup_in_batch(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the first valid record per event ID and batch to the lake, and return the stored events."""
    lake = Lake(spark, lake_dir)
    processed = batches.process(
        read_table(spark, data_dir, "raw_changes"), with_rejects=False
    )
    lake.land(processed, zones=[lake.events])
    return lake.events.read().select("batch_no", "seq", *EVENT, *LANDING_HOUR)


def dedup_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events across batches, keeping the first occurrence and counting deliveries."""
    event_columns = [
        "event_id",
        "seq",
        "batch_no",
        "event_time",
        "wiki",
        "title",
        "user",
        "bytes_changed",
    ]
    events = valid_events(read_table(spark, data_dir, "raw_changes")).select(
        *event_columns
    )
    return dedup.deduplicate_across_batches(events).select(
        *event_columns, "copies", "batches"
    )


def window_partials(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Write each batch's partial aggregates per window and wiki to the lake, and read them back."""
    lake = Lake(spark, lake_dir)
    lake.land(
        _process_batches_for_measures(spark, data_dir, window_seconds),
        zones=[lake.partials],
    )
    return lake.partials.read().select("batch_no", *PARTIAL, *LANDING_HOUR)


def batch_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deterministic ID used to detect retries of each batch."""
    return (
        _process_batches_for_measures(spark, data_dir)
        .summaries()
        .select("batch_no", "batch_id", "enriched")
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's record counts by outcome, without writing any output."""
    return (
        _process_batches_for_measures(spark, data_dir)
        .summaries()
        .select("batch_no", "batch_id", *LANDING_HOUR, *BATCH_COUNTS)
    )


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the batch summaries into totals for the run."""
    return ingest.compute_run_totals(batch_summary(spark, data_dir))


def redrive_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the records, then reprocess quarantined events whose timestamps were in milliseconds."""
    lake = Lake(spark, lake_dir)
    ingest.load_records(read_table(spark, data_dir, "raw_changes"), lake)
    return ingest.redrive(lake).select(
        "event_id", "seq", "event_time", "wiki", "event_type", "bytes_changed"
    )


def feed_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Ingest raw records, register the lake in the catalog, and query its rollup view for the busiest wikis."""
    records = read_table(spark, data_dir, "raw_changes")
    lake = Lake(spark, lake_dir)
    ingest.load_records(records, lake)
    (rollup,) = catalog.read_current_tables(lake, catalog.ROLLUP_VIEW)
    return dashboards.busiest_wikis(
        rollup, as_of or latest(records, "arrival_ts") or datetime.now(UTC)
    )


def _process_batches_for_measures(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> batches.Batches:
    return batches.process(
        read_table(spark, data_dir, "raw_changes"),
        window_seconds,
        MEASURE_INPUT_COLUMNS,
        with_rejects=False,
    )
