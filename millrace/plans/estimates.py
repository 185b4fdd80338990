"""Approximate queries using sketches and Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import sketches
from millrace.functions.columns import named_columns
from millrace.operators import bloom
from millrace.session import new_work_dir
from millrace.sources import json_lines
from millrace.sources.tables import read_table
from millrace.storage.table import Table


def approx_distinct_editors(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Store hourly sketches of users and pages, and merge them into daily and overall distinct counts."""
    events = read_table(spark, data_dir, "landed_events")
    sketch_table = Table(
        spark,
        summary_dir or new_work_dir(spark, "audience"),
        sketches.AUDIENCE_SCHEMA,
        ["dt"],
    )
    sketch_table.replace(
        events.select("dt", "hour").distinct(),
        sketches.build_hourly_audience_sketches(events),
    )
    return sketches.audience(sketch_table.read())


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate change size quantiles per wiki, separately for bots and humans."""
    return sketches.compute_change_quantiles(
        read_table(spark, data_dir, "landed_events")
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lag percentiles per consumer and hour."""
    return sketches.compute_lag_percentiles(
        read_table(spark, data_dir, "consumer_runs")
    )


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pages with at least 0.1% of all events, without counting every page."""
    return sketches.find_heavy_hitter_pages(
        read_table(spark, data_dir, "landed_events")
    )


def approx_seen_before(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of landed event IDs, and flag incoming IDs that may already have landed."""
    events = read_table(spark, data_dir, "landed_events")
    filter_table = Table(
        spark,
        summary_dir or new_work_dir(spark, "filters"),
        bloom.SCHEMA | {"name": "string"},
        ["name"],
    )
    bloom_filter = bloom.build(events, "event_id", capacity=events.count())
    filter_table.overwrite(
        bloom_filter.selectExpr("*", "'event_id' AS name"), [("event_id",)]
    )

    incoming_ids = json_lines.extract_event_ids(
        read_table(spark, data_dir, "delivery_lines")
    )
    id_counts = incoming_ids.groupBy("event_id").agg(
        *named_columns(line_count="count(*)")
    )
    return bloom.probe(
        id_counts, "event_id", filter_table.read().select(*bloom.SCHEMA), "maybe_landed"
    )
