"""Sessionization of user activity using gaps-and-islands interval merging."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators.joins import skew_safe_join

SESSION_GAP_SECONDS = 30 * times.MINUTE


def with_island_ids(
    intervals: DataFrame, key: str, start: str, end: str, gap: int
) -> DataFrame:
    """Add a per-key `island` ID that increments after each gap of at least `gap` between intervals.

    Each key's intervals are sorted in a single task, so pass at most a few per time slot.
    """
    window_spec = f"PARTITION BY {key} ORDER BY {start}, {end}"
    previous_max_end = f"max({end}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return intervals.selectExpr(
        "*", f"{start} - {previous_max_end} >= {gap} AS _opens"
    ).selectExpr(
        "* EXCEPT (_opens)", f"count_if(_opens) OVER ({window_spec}) AS island"
    )


def aggregate_slot_spans(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the `first_at` and `last_at` event times, in microseconds, per user and non-empty `slot`."""
    slot = named_columns(slot=times.slot("event_time", gap_seconds))
    event_micros = times.micros("event_time")
    return events.groupBy("user", *slot).agg(
        *named_columns(first_at=f"min({event_micros})", last_at=f"max({event_micros})")
    )


def sessionize(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Return one row per user session, splitting on inactivity gaps of at least `gap_seconds`.

    Events in the same time slot of that width always share a session, so sessions are built by
    merging slots. The number of slots depends on the time range, not on the user's event volume.

    Pass precomputed `spans`, as returned by `aggregate_slot_spans`, to save a pass over the events.
    A slot may have a few spans, and a whole session's span may represent its events in each slot.
    """
    slotted_events = events.select(
        "*", *named_columns(slot=times.slot("event_time", gap_seconds))
    )
    slot_spans = aggregate_slot_spans(events, gap_seconds) if spans is None else spans
    islands = with_island_ids(
        slot_spans, "user", "first_at", "last_at", gap_seconds * times.MICROS_PER_SECOND
    )
    return (
        skew_safe_join(
            slotted_events,
            islands.select("user", "slot", "island").distinct(),
            ["user", "slot"],
        )
        .groupBy("user", "island")
        .agg(
            *named_columns(
                session_start="min(event_time)",
                session_end="max(event_time)",
                events="count(DISTINCT event_id)",
                edits="count(DISTINCT event_id) FILTER (WHERE event_type = 'edit')",
                wikis="count(DISTINCT wiki)",
                any_bot="bool_or(is_bot)",
            )
        )
        .drop("island")
    )
