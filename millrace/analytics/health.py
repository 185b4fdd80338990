"""Ingestion health metrics: alarms, retries, outages, load and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators.joins import skew_safe_join
from millrace.operators.ordered import RunningAggregate, with_running_aggregates

LAG_MS = times.millis_between("newest_arrival_ts", "processed_at")

LAG_LIMIT_MS = 60_000
LAG_ALARM_MINUTES = 3
MAX_RETRIES = 5
FEED_TIMEOUT_SECONDS = 30


def compute_max_lag_per_minute(runs: DataFrame) -> DataFrame:
    """Compute the maximum lag per consumer and `minute` index, omitting minutes with no known lag."""
    return (
        runs.filter("newest_arrival_ts IS NOT NULL")
        .groupBy(
            "consumer", *named_columns(minute=times.slot("processed_at", times.MINUTE))
        )
        .agg(*named_columns(max_lag_ms=f"max({LAG_MS})"))
    )


def evaluate_lag_alarm(
    runs: DataFrame, limit_ms: int = LAG_LIMIT_MS, minutes: int = LAG_ALARM_MINUTES
) -> DataFrame:
    """Set `in_alarm` when consumer lag exceeds `limit_ms` in `minutes` consecutive clock minutes."""
    breach_count = f"""count_if(max_lag_ms > {limit_ms})
        OVER (PARTITION BY consumer ORDER BY minute RANGE {minutes - 1} PRECEDING)"""
    return compute_max_lag_per_minute(runs).selectExpr(
        "consumer",
        f"{times.slot_start('minute', times.MINUTE)} AS period_start",
        "max_lag_ms",
        f"max_lag_ms > {limit_ms} AS breaching",
        f"{breach_count} = {minutes} AS in_alarm",
    )


def evaluate_error_alarm(runs: DataFrame, period_seconds: int = 300) -> DataFrame:
    """Set `in_alarm` for each period in which a consumer had a failed run."""
    period = named_columns(period_start=times.floor("processed_at", period_seconds))
    return (
        runs.select(
            "run_id",
            "consumer",
            *period,
            *named_columns(failed="error_type IS NOT NULL"),
        )
        .distinct()
        .groupBy("consumer", "period_start")
        .agg(
            *named_columns(
                runs="count(*)", errors="count_if(failed)", in_alarm="bool_or(failed)"
            )
        )
    )


def summarize_retry_outcomes(
    runs: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Summarize the current retry status of each batch that failed at least once."""
    sort_key = "struct(processed_at, run_id)"
    outcome = f"""CASE WHEN max_by(error_type IS NULL, {sort_key}) THEN 'recovered'
        WHEN count(error_type) > {max_retries} THEN 'abandoned' ELSE 'pending' END"""
    return (
        runs.drop("newest_arrival_ts", "duration_ms")
        .distinct()
        .groupBy("consumer", "shard", "first_seq")
        .agg(
            *named_columns(
                attempts="count(*)",
                failures="count(error_type)",
                first_error=f"min_by(error_type, {sort_key}) FILTER (WHERE error_type IS NOT NULL)",
                outcome=outcome,
                blocked_ms=times.millis_between(
                    "min(processed_at)", "max(processed_at)"
                ),
                last_record_count=f"max_by(record_count, {sort_key})",
            )
        )
        .filter("failures > 0")
    )


def find_feed_gaps(lines: DataFrame, seconds: int = FEED_TIMEOUT_SECONDS) -> DataFrame:
    """Find gaps longer than `seconds` during which no connection received a line.

    Such a gap cannot fit in a time bucket of that width, so only the first and last timestamps of
    each bucket are compared.
    """
    buckets = lines.groupBy(
        *named_columns(slot=times.slot("received_at", seconds))
    ).agg(
        *named_columns(
            opening="min(struct(received_at, line_id, connection_id))",
            closing="max(received_at)",
        )
    )
    gaps = (
        with_running_aggregates(
            buckets,
            [],
            ["slot"],
            before={"gap_start": RunningAggregate("max", "closing")},
        )
        .selectExpr(
            "gap_start", "opening.received_at AS gap_end", "opening.connection_id"
        )
        .filter(f"gap_end > {times.shift('gap_start', seconds)}")
    )
    connections = lines.groupBy("connection_id").agg(
        *named_columns(connected_at="min(received_at)")
    )
    return skew_safe_join(gaps, connections, ["connection_id"]).selectExpr(
        "gap_start",
        "gap_end",
        f"{times.exact_seconds_between('gap_start', 'gap_end')} AS gap_seconds",
        "connection_id AS resumed_connection_id",
        "connected_at = gap_end AS reconnected",
    )


def compute_ingest_rate(records: DataFrame) -> DataFrame:
    """Compute records per minute for each shard, plus a stream-wide row with a null shard."""
    return (
        records.rollup("shard")
        .agg(
            *named_columns(
                record_count="count(*)",
                first_arrival="min(arrival_ts)",
                last_arrival="max(arrival_ts)",
            )
        )
        .select(
            "*",
            *named_columns(
                elapsed_seconds=times.exact_seconds_between(
                    "first_arrival", "last_arrival"
                )
            ),
        )
        .selectExpr(
            "*",
            "60 * record_count / greatest(elapsed_seconds, 1e-6) AS events_per_minute",
        )
    )


def compute_shard_load(records: DataFrame) -> DataFrame:
    """Compute records, bytes and the hottest partition key by record count, per shard and minute."""
    period = named_columns(period_start=times.floor("arrival_ts", times.MINUTE))
    return (
        records.groupBy("shard", *period, "partition_key")
        .agg(
            *named_columns(
                records="count(*)", size="sum(coalesce(octet_length(payload), 0))"
            )
        )
        .groupBy("shard", "period_start")
        .agg(
            *named_columns(
                record_count="sum(records)",
                payload_bytes="sum(size)",
                key_count="count(*)",
                top_key="min(struct(-records, partition_key)).partition_key",
                top_key_share="max(records) / sum(records)",
            )
        )
        .selectExpr(
            "*",
            "record_count / sum(record_count) OVER (PARTITION BY period_start) AS shard_share",
        )
    )


def compute_out_of_order_stats(events: DataFrame) -> DataFrame:
    """Compute the count and maximum event-time lag of out-of-order events per partition key."""
    with_prior_events = with_running_aggregates(
        events.select("partition_key", "seq", "event_time"),
        ["partition_key"],
        ["seq"],
        before={
            "newest": RunningAggregate("max", "event_time"),
            "previous": RunningAggregate("max", "struct(seq, event_time)"),
        },
    )
    return with_prior_events.groupBy("partition_key").agg(
        *named_columns(
            events="count(*)",
            behind_events="count_if(event_time < newest)",
            max_behind_s=f"greatest(max({times.seconds_between('event_time', 'newest')}), 0)",
            steps_back="count_if(event_time < previous.event_time)",
        )
    )
