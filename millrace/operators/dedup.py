"""Deduplication of events that were delivered more than once.

Duplicates are removed by aggregation, so each task combines its rows map-side before the shuffle
and a heavily duplicated id does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.columns import named_columns, struct
from millrace.schemas import EVENT_CONTENT_COLUMNS


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Keep the first row per key, sorting by `order_by` and then the remaining columns, with nulls first.

    `aggregates` are computed over all rows for the key, and each replaces any column of the same name.
    """
    other_columns = [
        name for name in df.columns if name not in {*keys, *order_by, *aggregates}
    ]
    return (
        df.groupBy(*keys)
        .agg(
            *named_columns(
                _first=f"min({struct([*order_by, *other_columns])})", **aggregates
            )
        )
        .select(*keys, "_first.*", *aggregates)
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return `event_id` and `columns` from each id's earliest ingested row, breaking ties in table column order.

    Columns after the last requested one cannot affect the result, so they are pruned.
    """
    last_index = max(
        EVENT_CONTENT_COLUMNS.index(name)
        for name in ("event_id", *columns)
        if name in EVENT_CONTENT_COLUMNS
    )
    projected = events.select(*EVENT_CONTENT_COLUMNS[: last_index + 1], "ingested_at")
    return deduplicate_by_key(projected, ["event_id"], ["ingested_at"]).select(
        "event_id", *columns
    )


def deduplicate_across_batches(events: DataFrame) -> DataFrame:
    """Keep each id's row with the lowest `seq`, adding its row count (`copies`) and batch count (`batches`)."""
    per_batch = deduplicate_by_key(
        events, ["event_id", "batch_no"], ["seq"], copies="count(*)"
    )
    return deduplicate_by_key(
        per_batch, ["event_id"], ["seq"], copies="sum(copies)", batches="count(*)"
    )
