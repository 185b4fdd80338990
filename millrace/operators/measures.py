"""Aggregation of the six measures per event-time window and wiki, and rollup of partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import (
    named_columns,
    total,
    sum_partial_totals,
    to_wide_decimal,
)
from millrace.schemas import MEASURES, WINDOW

EVENT_AGGREGATES = {
    "event_count": "count(*)",
    "edit_count": "count_if(event_type = 'edit')",
    "new_page_count": "count_if(event_type = 'new')",
    "bot_count": "count_if(is_bot)",
    "total_bytes_changed": total("bytes_changed"),
    "abs_bytes_changed": total(f"abs({to_wide_decimal('bytes_changed')})"),
}

# The event columns needed to compute the measures, plus the event id for deduplication.
MEASURE_INPUT_COLUMNS = (
    "event_id",
    "event_time",
    "event_type",
    "wiki",
    "is_bot",
    "bytes_changed",
)


def sum_measure_expr(name: str, partial_expr: str) -> str:
    """Return a SQL expression summing a measure's partials. One outlier length can push a byte sum past 64 bits."""
    return (
        sum_partial_totals(partial_expr)
        if name.endswith("bytes_changed")
        else f"try_sum({partial_expr})"
    )


PARTIAL_AGGREGATES = {name: sum_measure_expr(name, name) for name in MEASURES}


def measure(
    events: DataFrame, window_seconds: int, per: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute the measures and any `extra_aggs`, grouped by window, wiki and the columns in `per`."""
    window_start = named_columns(window_start=times.floor("event_time", window_seconds))
    return events.groupBy(*per, *window_start, "wiki").agg(
        *named_columns(**EVENT_AGGREGATES, **extra_aggs)
    )


def roll_up(
    partials: DataFrame, per: Sequence[str] = tuple(WINDOW), **extra_aggs: str
) -> DataFrame:
    """Sum partial aggregates. Sums are order-independent, so late-arriving partials are still counted."""
    return partials.groupBy(*per).agg(
        *named_columns(**PARTIAL_AGGREGATES, **extra_aggs)
    )
