"""Dashboards and rollups over the lake's partial aggregates and events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import dashboards, rollups
from millrace.session import checkpoint, new_work_dir
from millrace.sources.tables import read_table
from millrace.storage import catalog
from millrace.storage.table import Table


def edits_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read the view that sums partial aggregates per minute and wiki."""
    return catalog.create_rollup_temp_views(read_table(spark, data_dir, "agg_partials"))


def trailing_filter(
    spark: SparkSession, data_dir: str, minutes: int = 15, as_of: datetime | None = None
) -> DataFrame:
    """Return the partial aggregates in the dashboard's trailing window of `minutes`."""
    return dashboards.filter_trailing_minutes(
        read_table(spark, data_dir, "agg_partials"), minutes, as_of
    )


def busiest_wikis(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Rank the ten wikis with the most events in the last 15 minutes."""
    return dashboards.busiest_wikis(read_table(spark, data_dir, "agg_partials"), as_of)


def wiki_timeseries(
    spark: SparkSession, data_dir: str, wiki: str = "enwiki"
) -> DataFrame:
    """Return a wiki's time series for its latest 60 active minutes."""
    return dashboards.get_wiki_timeseries(
        read_table(spark, data_dir, "agg_partials"), wiki
    )


def bot_share(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the bot and human shares of the last hour's events."""
    return dashboards.bot_share(read_table(spark, data_dir, "agg_partials"), as_of)


def largest_changes(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """List the twenty largest changes that landed today."""
    return dashboards.get_largest_changes(
        read_table(spark, data_dir, "landed_events"), as_of
    )


def trending_pages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Rank the fifty pages with the largest hour-over-hour increase in human edits."""
    return dashboards.find_trending_pages(
        read_table(spark, data_dir, "landed_events"), as_of
    )


def dense_wiki_series(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build each wiki's gap-filled, per-minute time series for the last hour, with a moving average."""
    return dashboards.build_dense_timeseries(
        read_table(spark, data_dir, "agg_partials"), as_of
    )


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where a wiki's event rate exceeds five times its rate over the preceding hour."""
    return dashboards.detect_activity_spikes(
        read_table(spark, data_dir, "agg_partials")
    )


def tumbling_window(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (10, 60, 420)
) -> DataFrame:
    """Aggregate deduplicated events into tumbling windows of several sizes in one pass."""
    return rollups.aggregate_by_window_sizes(
        read_table(spark, data_dir, "landed_events"), widths
    )


def top_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest (window, wiki) partial aggregates in each stored batch."""
    return rollups.get_largest_partials_per_batch(
        read_table(spark, data_dir, "agg_partials")
    )


def rollup_without_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum partial aggregates, deduplicating batches that a retry wrote to another hourly partition."""
    return rollups.without_replays(read_table(spark, data_dir, "agg_partials"))


def rollup_hour_day(
    spark: SparkSession, data_dir: str, rollup_dir: str | None = None
) -> DataFrame:
    """Write hourly and daily rollups of the measures and their peaks, for long-range charts."""
    rollup_df = checkpoint(
        rollups.rollup_by_hour_and_day(read_table(spark, data_dir, "agg_partials"))
    )
    output_dir = rollup_dir or new_work_dir(spark, "periods")
    table = Table(
        spark,
        output_dir,
        dict(rollup_df.dtypes),
        ["grain"],
        sort_by=["period_start", "wiki"],
    )
    table.overwrite(rollup_df, [(grain,) for grain in rollups.GRAINS])
    return table.read()


def window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each window's count as late-arriving partial aggregates update it."""
    return rollups.build_count_history(read_table(spark, data_dir, "agg_partials"))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, editors and bytes by wiki, type and namespace, with all subtotals."""
    return rollups.build_activity_cube(read_table(spark, data_dir, "landed_events"))
