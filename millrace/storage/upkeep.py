"""Range reads, compaction and repair for lake zones, including zones that a stream is writing to."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import times
from millrace.functions.columns import named_columns, to_wide_decimal
from millrace.operators.dedup import deduplicate_events
from millrace.operators.measures import EVENT_AGGREGATES, MEASURE_INPUT_COLUMNS, roll_up
from millrace.operators.ranking import latest
from millrace.schemas import LANDING_HOUR, MEASURES, WINDOW
from millrace.session import materialize
from millrace.storage.lake import BATCH_ATTEMPT_KEY, Lake
from millrace.storage.retention import RETENTION_DAYS
from millrace.storage.table import Table

TARGET_FILE_BYTES = 64 * 1024 * 1024

# The lake has no partitions before this hour.
FIRST_HOUR = datetime(2024, 1, 1)

# Sentinel batch ID for partial aggregates merged from multiple batches.
FOLDED = "folded"


def read_hour_range(
    table: Table, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Read the landing partitions from the hour of `start_time` through the hour of `end_time`, inclusive."""
    start_slot = times.slot(
        f"greatest({times.literal(start_time)}, {times.literal(FIRST_HOUR)})",
        times.HOUR,
    )
    end_slot = times.slot(times.literal(end_time), times.HOUR)
    hours_df = table.spark.sql(
        f"SELECT explode(if({start_slot} <= {end_slot}, sequence({start_slot}, {end_slot}), NULL)) AS slot"
    )
    partitions_df = hours_df.select(
        *named_columns(
            **times.landing_partition_values(times.slot_start("slot", times.HOUR))
        )
    )
    return table.read_partitions(partitions_df)


def get_partition_stats(table: Table) -> DataFrame:
    """Return a snapshot of `files` and `size_bytes` per hourly partition. All but the latest are `closed`."""
    table.recover()
    stats_df = (
        table.listing()
        .groupBy(*LANDING_HOUR)
        .agg(*named_columns(files="count(*)", size_bytes="sum(file_bytes)"))
    )
    stats_df = materialize(stats_df)
    partition_key = F.struct(*LANDING_HOUR)
    return stats_df.withColumn(
        "closed", partition_key < stats_df.agg(F.max(partition_key)).scalar()
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact closed partitions into files of about `target_bytes`, where that at least halves the file count.

    Returns the partition stats from before compaction. A large partition is distributed evenly across
    one task per output file. A partition that receives a concurrent write is skipped until the next run.
    """
    stats_df = get_partition_stats(table)
    file_counts_df = stats_df.selectExpr(
        "*", f"greatest(ceil(size_bytes / {target_bytes}), 1) AS needed"
    )
    candidates = (
        file_counts_df.filter("closed AND files >= 2 * needed")
        .select(*LANDING_HOUR, "needed")
        .collect()
    )
    offsets = list(accumulate((row.needed for row in candidates), initial=0))

    def repartition_for_output(df: DataFrame) -> DataFrame:
        plan_rows = [
            (*row, offset) for row, offset in zip(candidates, offsets, strict=False)
        ]
        plan_df = table.spark.createDataFrame(
            plan_rows, "dt string, hour string, needed long, first_output long"
        )
        partition_id = F.expr(
            "int(first_output + pmod(xxhash64(file, file_row), needed))"
        )
        return df.join(
            materialize(plan_df.coalesce(1)), list(LANDING_HOUR)
        ).repartitionById(offsets[-1], partition_id)

    table.rewrite([(row.dt, row.hour) for row in candidates], repartition_for_output)
    return stats_df


def fold_partials(lake: Lake) -> DataFrame:
    """Merge the per-batch partial aggregates of each closed partition into one row per window and wiki.

    Returns the partition stats from before the merge. Already merged partitions are skipped. Merged
    batches are recorded in `lake.folded` so that retries are not double-counted.
    """
    zone = lake.partials
    stats_df = get_partition_stats(zone)
    is_unmerged = f"batch_id != '{FOLDED}'"
    unmerged_hours_df = zone.read().filter(is_unmerged).select(*LANDING_HOUR).distinct()

    def merge_partials(df: DataFrame) -> DataFrame:
        lake.folded.append(df.filter(is_unmerged).select(*BATCH_ATTEMPT_KEY).distinct())
        merged_df = roll_up(
            df,
            per=[*LANDING_HOUR, *WINDOW],
            batches="sum(coalesce(batches, 1))",
            late_count="sum(late_count)",
            processed_at="max(processed_at)",
        )
        return zone.in_file_layout(merged_df.withColumn("batch_id", F.lit(FOLDED)))

    zone.rewrite(
        zone.partitions_of(
            stats_df.filter("closed").join(unmerged_hours_df, list(LANDING_HOUR))
        ),
        merge_partials,
    )
    return stats_df


def repair_rollup(
    lake: Lake, cutoff: datetime | None = None, window_seconds: int = times.MINUTE
) -> DataFrame:
    """Append and return a batch of correcting partials so that the rollup counts each stored event ID once.

    Windows that start before `cutoff` are skipped because their events may have expired. The cutoff
    defaults to the latest ingestion time minus the retention period. A null stored sum stays null,
    and a correction that overflows 64 bits is null. Run this only when no batch is partially written.
    """
    lake.events.recover()
    lake.partials.recover()
    events_df = lake.events.read()
    batch_id = f"repair-{uuid.uuid4().hex[:16]}"
    if (max_ingested_at := latest(events_df, "ingested_at")) is not None:
        in_scope = f"window_start >= {times.literal(cutoff or max_ingested_at - timedelta(days=RETENTION_DAYS))}"
        as_of = times.literal(max_ingested_at)
        metadata_cols = named_columns(
            batch_id=f"'{batch_id}'",
            processed_at=as_of,
            **times.landing_partition_values(as_of),
        )
        corrections_df = _compute_corrections(
            events_df, lake.partials.read(), window_seconds
        ).filter(in_scope)
        lake.partials.append(corrections_df.select("*", *metadata_cols))
    return lake.partials.read().filter(F.col("batch_id") == batch_id)


def _compute_corrections(
    events_df: DataFrame, partials_df: DataFrame, window_seconds: int
) -> DataFrame:
    bytes_expr = f"coalesce({to_wide_decimal('bytes_changed')}, 0)"
    exact_aggs = EVENT_AGGREGATES | {
        "total_bytes_changed": f"sum({bytes_expr})",
        "abs_bytes_changed": f"sum(abs({bytes_expr}))",
    }
    window_start = named_columns(window_start=times.floor("event_time", window_seconds))
    expected_df = (
        deduplicate_events(events_df, *MEASURE_INPUT_COLUMNS[1:])
        .groupBy(*window_start, "wiki")
        .agg(*named_columns(**exact_aggs))
    )
    negated_df = partials_df.select(
        *WINDOW,
        *named_columns(**{name: f"-{to_wide_decimal(name)}" for name in MEASURES}),
    )
    delta_aggs = {
        name: f"if(count({name}) = count(*), sum({name}), NULL)" for name in MEASURES
    }
    return (
        expected_df.unionByName(negated_df)
        .groupBy(*WINDOW)
        .agg(*named_columns(**delta_aggs))
        .filter(" OR ".join(f"{name} != 0" for name in MEASURES))
        .select(
            *WINDOW,
            *named_columns(
                **{name: f"try_cast({name} AS bigint)" for name in MEASURES}
            ),
        )
    )
