"""Rollups of events and partial aggregates: custom window sizes, coarser grains and count history."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import (
    named_columns,
    struct,
    total,
    sum_partial_totals,
    to_wide_decimal,
)
from millrace.operators.dedup import deduplicate_events
from millrace.operators.joins import skew_safe_join
from millrace.operators.measures import (
    PARTIAL_AGGREGATES,
    measure,
    sum_measure_expr,
    roll_up,
)
from millrace.operators.ordered import RunningAggregate, with_running_aggregates
from millrace.operators.ranking import top_n
from millrace.schemas import LANDING_HOUR, MEASURES, WINDOW

GRAINS = {"hour": times.HOUR, "day": times.DAY}


def aggregate_by_window_sizes(
    events: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Aggregate deduplicated events for each window size, given in seconds.

    Events are aggregated once at the greatest common divisor of the sizes, then rolled up.
    """
    deduplicated = deduplicate_events(
        events, "event_time", "event_type", "wiki", "is_bot", "bytes_changed"
    )
    window_structs = ", ".join(
        f"struct({size}L AS window_seconds, {times.floor('window_start', size)} AS window_start)"
        for size in sorted(set(window_sizes))
    )
    base_aggregates = measure(deduplicated, math.gcd(*window_sizes))
    exploded = base_aggregates.selectExpr(
        f"inline(array({window_structs}))", "wiki", *MEASURES
    )
    return roll_up(exploded, per=["window_seconds", *WINDOW])


def without_replays(partials: DataFrame) -> DataFrame:
    """Roll up only each batch's earliest hourly partition, counting later ones in `replayed_events`."""
    partition_expr = struct(LANDING_HOUR)
    first_partitions = partials.groupBy("batch_id").agg(
        *named_columns(origin=f"min({partition_expr})")
    )
    flagged = skew_safe_join(partials, first_partitions, ["batch_id"]).selectExpr(
        "*", f"{partition_expr} = origin AS original"
    )
    original_sums = {
        name: sum_measure_expr(name, f"if(original, {name}, 0)") for name in MEASURES
    }
    replayed_sum = "sum(if(original, 0, event_count))"
    return flagged.groupBy(*WINDOW).agg(
        *named_columns(**original_sums, replayed_events=replayed_sum)
    )


def rollup_by_hour_and_day(partials: DataFrame) -> DataFrame:
    """Compute hourly and daily measures and peak minutes per wiki, plus overall rows with a null wiki."""
    per_minute = partials.groupingSets([[*WINDOW], ["window_start"]], *WINDOW).agg(
        *named_columns(**PARTIAL_AGGREGATES)
    )
    period_structs = ", ".join(
        f"struct('{grain}' AS grain, {times.floor('window_start', seconds)} AS period_start)"
        for grain, seconds in GRAINS.items()
    )
    return roll_up(
        per_minute.selectExpr("*", f"inline(array({period_structs}))"),
        per=["grain", "period_start", "wiki"],
        active_minutes="count(*)",
        peak_events="max(event_count)",
        peak_minute="min(struct(-event_count, window_start)).window_start",
    )


def build_count_history(partials: DataFrame) -> DataFrame:
    """Build the revision history of each window's event count, with validity intervals."""
    increments = partials.groupBy(*WINDOW, "processed_at").agg(
        *named_columns(added_events="sum(event_count)")
    )
    history = with_running_aggregates(
        increments,
        list(WINDOW),
        ["processed_at"],
        before={
            "earlier_revisions": RunningAggregate("sum", "1"),
            "earlier": RunningAggregate("sum", "added_events"),
        },
        after={
            "later": RunningAggregate("sum", "added_events"),
            "valid_until": RunningAggregate("min", "processed_at"),
        },
    )
    return history.selectExpr(
        *WINDOW,
        "processed_at",
        "earlier_revisions + 1 AS revision",
        "added_events",
        "earlier + added_events AS events_so_far",
        "earlier + added_events + later AS final_events",
        "valid_until",
    )


def get_largest_partials_per_batch(partials: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top partial aggregates by event count for each stored batch."""
    batch_key = [*LANDING_HOUR, "batch_id"]
    ranked = top_n(partials, ["event_count DESC", *WINDOW], limit, per=batch_key)
    return ranked.select(
        *batch_key, "place", *WINDOW, "event_count", "edit_count", "bot_count"
    )


def build_activity_cube(events: DataFrame) -> DataFrame:
    """Build a cube of deduplicated events over wiki, event type and namespace.

    Events are pre-aggregated per user so that the cube expands aggregates instead of raw events.
    """
    dimensions = ["wiki", "event_type", "namespace"]
    count_exprs = {
        "events": "count(*)",
        "bot_events": "count_if(is_bot)",
        "minor_events": "count_if(is_minor)",
    }
    byte_exprs = {
        "bytes_added": total("greatest(bytes_changed, 0)"),
        "bytes_removed": total(f"-{to_wide_decimal('least(bytes_changed, 0)')}"),
    }
    return (
        deduplicate_events(
            events, *dimensions, "user", "is_bot", "is_minor", "bytes_changed"
        )
        .groupBy(*dimensions, "user")
        .agg(*named_columns(**count_exprs, **byte_exprs))
        .cube(*dimensions)
        .agg(
            *named_columns(rolled_up="grouping_id()", editors="count(DISTINCT user)"),
            *named_columns(
                **{name: sum_partial_totals(name) for name in count_exprs | byte_exprs}
            ),
        )
        .select("rolled_up", *dimensions, *count_exprs, "editors", *byte_exprs)
    )
