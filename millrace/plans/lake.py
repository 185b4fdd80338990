"""Jobs that write, register and maintain data lake tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.analytics import quality
from millrace.functions.columns import named_columns, quote
from millrace.operators.measures import EVENT_AGGREGATES
from millrace.operators.ranking import latest
from millrace.schemas import (
    EVENT,
    INPUT_TABLES,
    LANDING_HOUR,
    MEASURES,
    PARTIAL,
    WINDOW,
    conform_to_schema,
)
from millrace.session import checkpoint, materialize, run_concurrently, new_work_dir
from millrace.sources.tables import read_table
from millrace.storage import catalog, retention, upkeep
from millrace.storage.lake import Lake
from millrace.storage.merged import RollupTable, DeduplicatedEventsTable

_HOUR_COLUMNS = list(LANDING_HOUR)


def write_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write existing events to a new lake, and read them back."""
    return (
        _build_lake_with_events(spark, data_dir)
        .events.read()
        .select(*EVENT, *LANDING_HOUR)
    )


def write_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write existing partial aggregates to a new lake, sorted by window, and read them back."""
    return (
        _build_lake_with_partials(spark, data_dir)
        .partials.read()
        .select(*PARTIAL, *LANDING_HOUR)
    )


def events_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a lake's events through the external table registered in the catalog."""
    (events,) = catalog.read_current_tables(
        _build_lake_with_events(spark, data_dir), catalog.EVENTS_TABLE
    )
    return conform_to_schema(
        catalog.restore_empty_hours(events), INPUT_TABLES["landed_events"]
    )


def partials_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a lake's partial aggregates through the external table registered in the catalog."""
    (partials,) = catalog.read_current_tables(
        _build_lake_with_partials(spark, data_dir), catalog.PARTIALS_TABLE
    )
    return conform_to_schema(
        catalog.restore_empty_hours(partials), INPUT_TABLES["agg_partials"]
    )


def lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the events and partials zones, and audit each partition through SQL."""
    return catalog.audit_partitions(
        spark,
        catalog.register_lake(_build_lake_with_events_and_partials(spark, data_dir)),
    )


def partition_range_scan(
    spark: SparkSession, data_dir: str, last: datetime | None = None, hours: int = 24
) -> DataFrame:
    """Read events from the `hours` hourly partitions ending at `last`, pruning all others."""
    last = (
        last
        or latest(read_table(spark, data_dir, "landed_events"), "ingested_at")
        or upkeep.FIRST_HOUR
    )
    zone = _build_lake_with_events(spark, data_dir).events
    return upkeep.read_hour_range(zone, last - timedelta(hours=hours - 1), last).select(
        "event_id",
        "event_time",
        "event_type",
        "wiki",
        "title",
        "bytes_changed",
        *LANDING_HOUR,
    )


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Write events to a new lake, delete expired partitions, and count the remaining rows per hour."""
    as_of = as_of or latest(read_table(spark, data_dir, "landed_events"), "ingested_at")
    zone = _build_lake_with_events(spark, data_dir).events
    counts_before = checkpoint(
        zone.read().groupBy(*_HOUR_COLUMNS).agg(*named_columns(event_rows="count(*)"))
    )
    zone.expire(as_of, days, delete=True)
    counts_after = (
        zone.read().groupBy(*_HOUR_COLUMNS).agg(*named_columns(rows_left="count(*)"))
    )
    flagged_counts = counts_before.select(
        "*", *named_columns(expired=retention.is_expired(as_of, days))
    )
    return flagged_counts.join(counts_after, _HOUR_COLUMNS, "left").fillna(
        {"rows_left": 0}
    )


def compact_events(
    spark: SparkSession, data_dir: str, delivery_minutes: int = 20
) -> DataFrame:
    """Write each hour's events in several appends, compact closed hours, and report row and file counts."""
    events = read_table(spark, data_dir, "landed_events")
    zone = Lake(spark).events
    for start in range(0, 60, delivery_minutes):
        zone.append(
            events.filter(
                F.minute("ingested_at").between(start, start + delivery_minutes - 1)
            )
        )

    stats_before = upkeep.compact(zone).withColumnRenamed("files", "files_before")
    aggregates = {
        "event_rows": "count(*)",
        "distinct_ids": "count(DISTINCT event_id)",
        "abs_bytes_changed": EVENT_AGGREGATES["abs_bytes_changed"],
    }
    stats_after = (
        zone.read_with_origin()
        .groupBy(*_HOUR_COLUMNS)
        .agg(*named_columns(**aggregates, files_after="count(DISTINCT file)"))
    )
    return stats_before.join(stats_after, _HOUR_COLUMNS, "full").select(
        *_HOUR_COLUMNS, "closed", *aggregates, "files_before", "files_after"
    )


def compact_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partial aggregates, merge the batches in each closed hour, and return the compacted rows."""
    lake = _build_lake_with_partials(spark, data_dir)
    upkeep.fold_partials(lake)
    compacted_df = lake.partials.read().filter(F.col("batch_id") == upkeep.FOLDED)
    return compacted_df.select(
        *LANDING_HOUR, *WINDOW, *MEASURES, "batches", "processed_at"
    )


def merge_rollup_increments(
    spark: SparkSession, data_dir: str, hourly_loads: int = 3
) -> DataFrame:
    """Build a rollup table from older partial aggregates, then merge in the latest hours incrementally."""
    partials = read_table(spark, data_dir, "agg_partials")
    latest_hours = (
        partials.select(*_HOUR_COLUMNS)
        .distinct()
        .orderBy(*_HOUR_COLUMNS, ascending=False)
        .take(hourly_loads)
    )
    hour_filters = [
        f"(dt = {quote(dt)} AND hour = {quote(hour)})"
        for dt, hour in reversed(latest_hours)
    ]
    hour_filters = ["false"] * (hourly_loads - len(hour_filters)) + hour_filters
    loads = list(
        enumerate(
            [f"NOT ({' OR '.join(['false', *hour_filters])})", *hour_filters], start=1
        )
    )

    rollup = RollupTable(spark, new_work_dir(spark, "rollup"))
    # Replay the last load to simulate a restart.
    for load_id, condition in [*loads, loads[-1]]:
        rollup.load(partials.filter(condition), load_id)
    return rollup.read()


def upsert_delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered lines into a table deduplicated by event ID, counting redeliveries."""
    deduplicated_table = DeduplicatedEventsTable(
        spark, new_work_dir(spark, "unique-events")
    )
    deduplicated_table.seed(read_table(spark, data_dir, "landed_events"))
    lines = read_table(spark, data_dir, "delivery_lines")
    deduplicated_table.upsert(lines)
    # Replay the same lines to simulate a restart.
    deduplicated_table.upsert(lines)
    return deduplicated_table.read().select(
        "event_id",
        "event_time",
        "wiki",
        "title",
        "user",
        "bytes_changed",
        "ingested_at",
        "copies",
        "outcome",
    )


def resolve_fallback_wikis(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a copy of the events with fallback hostnames resolved to wikis, and return the mapping."""
    events = read_table(spark, data_dir, "landed_events")
    wiki_mapping = checkpoint(quality.build_fallback_wiki_mapping(events))
    resolved_events = quality.with_resolved_wikis(events, wiki_mapping)
    zone = Lake(spark, lake_dir).events
    zone.overwrite(resolved_events, zone.partitions_of(events))
    return wiki_mapping


def expire_existing_lake(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    as_of: datetime | None = None,
    days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Soft-delete an existing lake's expired partitions, and report SQL row counts before and after.

    If `lake_dir` is omitted, the lake is first built from the input tables. No files are deleted.
    """
    lake_dir = lake_dir or _build_lake_with_events_and_partials(spark, data_dir).root
    reader_lake = Lake(spark, lake_dir)
    events_zone = Lake(spark, lake_dir).events

    def count_rows_per_hour(df: DataFrame, name: str) -> DataFrame:
        return materialize(
            catalog.restore_empty_hours(df)
            .groupBy(*_HOUR_COLUMNS)
            .agg(F.count("*").alias(name))
        )

    hourly_counts = count_rows_per_hour(
        *catalog.read_current_tables(reader_lake, catalog.EVENTS_TABLE), "events_before"
    )
    expired_partitions = events_zone.expire(
        as_of or latest(events_zone.read(), "ingested_at"), days
    )
    events, partials = catalog.read_current_tables(
        reader_lake, catalog.EVENTS_TABLE, catalog.PARTIALS_TABLE
    )
    tables_after = {
        "events_after": events,
        "events_in_files": events_zone.with_expired.read(),
        "partial_rows": partials,
    }
    for name, df in tables_after.items():
        hourly_counts = hourly_counts.join(
            count_rows_per_hour(df, name), _HOUR_COLUMNS, "full"
        )
    joined_df = hourly_counts.fillna(0).join(expired_partitions, _HOUR_COLUMNS, "left")
    return joined_df.selectExpr(
        *_HOUR_COLUMNS, "files IS NOT NULL AS expired", "events_before", *tables_after
    )


def repair_rollup(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Append corrective partial aggregates to reconcile a lake's rollup with its events.

    Returns the corrections with event counts before and after the repair.
    If `lake_dir` is omitted, the lake is first built from the input tables.
    """
    lake = (
        Lake(spark, lake_dir)
        if lake_dir
        else _build_lake_with_events_and_partials(spark, data_dir)
    )

    def read_event_counts(name: str) -> DataFrame:
        (rollup,) = catalog.read_current_tables(lake, catalog.ROLLUP_VIEW)
        return conform_to_schema(
            rollup.withColumnRenamed("event_count", name), WINDOW | {name: "bigint"}
        )

    counts_before = materialize(read_event_counts("events_before"))
    corrections = upkeep.repair_rollup(lake, cutoff).select(*WINDOW, *MEASURES)
    report_df = corrections.join(counts_before, list(WINDOW), "left").join(
        read_event_counts("events_after"), list(WINDOW), "left"
    )
    return report_df.fillna(0, ["events_before", "events_after"])


def _build_lake_with_events_and_partials(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark)
    events = read_table(spark, data_dir, "landed_events")
    partials = read_table(spark, data_dir, "agg_partials")
    run_concurrently(
        spark,
        lambda: lake.events.append(events),
        lambda: lake.partials.append(partials),
    )
    return lake


def _build_lake_with_events(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark)
    lake.events.append(read_table(spark, data_dir, "landed_events"))
    return lake


def _build_lake_with_partials(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark)
    lake.partials.append(read_table(spark, data_dir, "agg_partials"))
    return lake
