"""Streaming jobs that replay a stored table in steps, restarting the query between steps.

Each job takes a directory for its output and checkpoint, and `step_rows`, the number of rows per
step. Rerunning a job with the same directory resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from millrace import ingest
from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators.batches import WINDOW_SECONDS
from millrace.operators.ordered import with_row_number
from millrace.operators.ranking import latest
from millrace.schemas import LANDING_HOUR
from millrace.session import materialize, run_concurrently, new_work_dir
from millrace.sources.tables import MAX_BYTES_PER_TRIGGER, read_table
from millrace.sources.text_files import follow_lines
from millrace.storage import catalog, upkeep
from millrace.storage.lake import Lake
from millrace.streaming import consumers
from millrace.streaming.editors import EditorSessions
from millrace.streaming.incidents import LagIncidents
from millrace.streaming.monitoring import MonitoredConsumer
from millrace.streaming.pages import NewPageFollowups, PageState
from millrace.streaming.producer import Producer
from millrace.streaming.rankings import BusiestWikis
from millrace.streaming.replay import (
    run_steps,
    run_remaining_steps,
    assign_steps_by_batch,
    assign_steps,
    replay,
)

_INGESTED_AT_MICROS = times.micros("ingested_at")
_PROCESSED_AT_MICROS = times.micros("processed_at")

_MAX_CATCH_UP_ROWS = 1_000_000


def stream_produce_keyed_log(
    spark: SparkSession,
    data_dir: str,
    log_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Stream feed lines into a keyed log, buffering incomplete frames between steps, and return the log."""
    job = Producer(spark, log_dir or new_work_dir(spark, "log"))
    return replay(
        job, read_table(spark, data_dir, "feed_lines"), "line_id", step_rows
    ).selectExpr(
        "line_id",
        "key AS partition_key",
        "key_position",
        "string(value) AS record_json",
    )


def stream_consume_to_lake(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    step_rows: int | None = None,
    events_zone: str = "events",
    partials_zone: str = "agg",
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Stream envelopes into a lake and return the resulting rollup."""
    job = consumers.EnvelopeConsumer(
        Lake(spark, lake_dir, events_zone, partials_zone), window_seconds
    )
    return replay(
        job, read_table(spark, data_dir, "batch_envelopes"), "invocation_id", step_rows
    )


def deliver_json_to_parquet(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Stream JSON lines into the events table, routing failures to the error zone, and return the table."""
    job = consumers.Delivery(Lake(spark, lake_dir))
    return replay(
        job, read_table(spark, data_dir, "delivery_lines"), "record_id", step_rows
    )


def stream_consume_and_deliver(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    step_rows: int | None = None,
    delivery_dir: str | None = None,
    step_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream envelopes to JSON Lines files, then load those into the events table with a second stream."""
    lake = Lake(spark, lake_dir)
    consumer = consumers.HandOver(lake, delivery_dir=delivery_dir)
    delivery = consumers.TextDelivery(lake)
    lines = follow_lines(spark, consumer.delivery_dir, step_bytes)
    steps = run_steps(
        consumer,
        assign_steps(
            read_table(spark, data_dir, "batch_envelopes"), "invocation_id", step_rows
        ),
    )
    next(steps, None)
    # The delivery stream stops after the currently available lines and resumes once the consumer finishes.
    delivery.catch_up(lines)
    run_remaining_steps(steps)
    delivery.catch_up(lines)
    return delivery.read().drop("record_id")


def late_data_rollup(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Stream batches into partial aggregates by event-time minute, with no limit on lateness."""
    job = consumers.LateDataRollup(Lake(spark, lake_dir))
    return replay(
        job, read_table(spark, data_dir, "raw_changes"), "batch_no", step_rows
    )


def stream_dedup_rollup(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Stream records into a lake, deduplicating by event ID, and return the rollup."""
    job = consumers.DeduplicatingConsumer(Lake(spark, lake_dir))
    return replay(job, read_table(spark, data_dir, "raw_changes"), "seq", step_rows)


def live_freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Stream batches into a lake and return the throughput, lag and freshness of each step.

    The entire table is treated as the initial backlog. `millrace follow records` runs the same job
    indefinitely with a 30-second trigger interval.
    """
    records = read_table(spark, data_dir, "raw_changes")
    return replay(
        _build_backlog_consumer(Lake(spark, lake_dir), records),
        records,
        "batch_no",
        step_rows,
    )


def stream_backlog_catchup(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Process a backlog with a strict row limit per step, and return each batch's step and remaining lag."""
    records = read_table(spark, data_dir, "raw_changes")
    job = _build_backlog_consumer(Lake(spark, lake_dir), records)
    max_step_rows = step_rows or min(
        max(-(-records.count() // 4), 1), _MAX_CATCH_UP_ROWS
    )
    run_remaining_steps(run_steps(job, assign_steps_by_batch(records, max_step_rows)))
    return job.progress.read()


def live_lake_dashboards(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    parts: int = 4,
    as_of: datetime | None = None,
) -> DataFrame:
    """Stream envelopes into a lake in equal-sized steps, querying the dashboards via SQL after each step."""
    envelopes = read_table(spark, data_dir, "batch_envelopes")
    step_expr = f"(position - 1) * {parts} div {max(envelopes.count(), 1)} + 1"
    numbered_df = with_row_number(
        envelopes.select("invocation_id", "processed_at"),
        [],
        ["invocation_id"],
        "position",
    )
    schedule = materialize(
        numbered_df.select(
            "invocation_id", "processed_at", *named_columns(step=step_expr)
        )
    )
    step_end_times = dict(
        schedule.groupBy("step").agg({"processed_at": "max"}).collect()
    )

    writer = consumers.EnvelopeConsumer(Lake(spark, lake_dir))
    steps = run_steps(
        writer, envelopes.join(schedule.drop("processed_at"), "invocation_id")
    )
    snapshots = []
    for round_no in range(1, parts + 1):
        if round_no in step_end_times:
            next(steps, None)
        snapshot_time = as_of or max(
            (ts for step, ts in step_end_times.items() if step <= round_no),
            default=None,
        )
        snapshot = catalog.dashboard(spark, writer.folder, snapshot_time)
        snapshots.append(
            materialize(snapshot.selectExpr(f"{round_no}L AS round_no", "*"))
        )
    return reduce(DataFrame.union, snapshots)


def compact_beside_stream(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Compact closed partitions during and after streaming, replay all envelopes, and return hourly counts."""
    envelopes = read_table(spark, data_dir, "batch_envelopes")
    lake = Lake(spark, lake_dir)

    def run_compaction() -> None:
        maintenance_lake = Lake(spark, lake.root)
        run_concurrently(
            spark,
            lambda: upkeep.compact(maintenance_lake.events),
            lambda: upkeep.fold_partials(maintenance_lake),
        )

    steps = run_steps(
        consumers.FirstAttemptConsumer(lake),
        assign_steps(envelopes, "invocation_id", step_rows),
    )
    next(steps, None)
    run_concurrently(spark, lambda: run_remaining_steps(steps), run_compaction)
    run_compaction()
    lake.land_once(ingest.process_envelopes(envelopes))

    partition_columns = list(LANDING_HOUR)
    distinct_ids_expr = "count(DISTINCT event_id)"
    event_count_expr = "sum(event_count)"
    events = (
        lake.events.read()
        .groupBy(partition_columns)
        .agg(*named_columns(event_rows="count(*)", distinct_ids=distinct_ids_expr))
    )
    partials = (
        lake.partials.read()
        .groupBy(partition_columns)
        .agg(*named_columns(partial_rows="count(*)", partial_events=event_count_expr))
    )
    return (
        upkeep.get_partition_stats(lake.events)
        .select(*partition_columns, "closed")
        .join(events, partition_columns)
        .join(partials, partition_columns, "left")
    )


def stream_busiest_wikis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Stream partial aggregates into a table of the top ten wikis per 15-minute sliding window."""
    job = BusiestWikis(spark, output_dir or new_work_dir(spark, "busiest-wikis"))
    return replay(
        job,
        read_table(spark, data_dir, "agg_partials"),
        _PROCESSED_AT_MICROS,
        step_rows,
    )


def stream_lag_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Stream the consumer invocation log into a table with one row per lag incident."""
    job = LagIncidents(spark, output_dir or new_work_dir(spark, "lag-incidents"))
    return replay(
        job,
        read_table(spark, data_dir, "consumer_runs"),
        _PROCESSED_AT_MICROS,
        step_rows,
    )


def stream_editor_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Stream events into a table of editor sessions, which late events may extend or merge."""
    job = EditorSessions(spark, output_dir or new_work_dir(spark, "editor-sessions"))
    return replay(
        job,
        read_table(spark, data_dir, "landed_events"),
        _INGESTED_AT_MICROS,
        step_rows,
    )


def stream_page_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Stream events into a table of each page's latest state."""
    job = PageState(spark, output_dir or new_work_dir(spark, "page-state"))
    return replay(
        job,
        read_table(spark, data_dir, "landed_events"),
        _INGESTED_AT_MICROS,
        step_rows,
    )


def stream_new_page_followups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_rows: int | None = None,
) -> DataFrame:
    """Stream events into a table of new pages and edits by other users within an hour of creation."""
    job = NewPageFollowups(
        spark, output_dir or new_work_dir(spark, "new-page-followups")
    )
    return replay(
        job,
        read_table(spark, data_dir, "landed_events"),
        _INGESTED_AT_MICROS,
        step_rows,
    )


def _build_backlog_consumer(lake: Lake, records: DataFrame) -> MonitoredConsumer:
    latest_arrival = latest(records, "arrival_ts")
    return MonitoredConsumer(lake, lambda _: latest_arrival)
