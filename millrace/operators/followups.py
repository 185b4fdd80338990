"""Counts of follow-up edits made by other users after a page is created.

Most pages are created once, so a join finds their edits. For a page that is recreated many times,
the join output would grow as creations times edits, so a sweep-line algorithm is used instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators.ordered import RunningAggregate, with_running_aggregates
from millrace.session import checkpoint

_PAGE_KEY = ["wiki", "title"]

# Maximum creations per page and time slot for the join path. An edit matches at most twice this many.
MAX_JOINED_CREATIONS = 16

# Running sums are scoped per page and per user, so the creator's own edits can be subtracted.
_WHOLE_PAGE = "'page'"

# Sort order for timeline rows with the same timestamp.
_SPAN_EDGE, _CREATION, _EDIT = range(3)


def count_followups(creations: DataFrame, edits: DataFrame, seconds: int) -> DataFrame:
    """Add `followups` and `first_followup_at` to distinct creations (`creator`, `created_at`).

    Follow-ups are edits to the page by another user within `seconds` after its creation (both
    bounds inclusive), counted by distinct event id.
    """
    slot_keys = [*_PAGE_KEY, "slot"]
    slotted = creations.select(
        "*", *named_columns(slot=times.slot("created_at", seconds))
    )
    hot_keys = checkpoint(
        slotted.groupBy(*slot_keys).count().filter(f"count > {MAX_JOINED_CREATIONS}")
    )
    if hot_keys.isEmpty():
        return _count_by_join(slotted, edits, seconds)
    non_skewed, skewed = (
        slotted.join(hot_keys, slot_keys, how) for how in ("left_anti", "left_semi")
    )
    skewed_counts = _count_by_sweep_line(
        skewed, edits.join(hot_keys, _PAGE_KEY, "left_semi"), seconds
    )
    return _count_by_join(non_skewed, edits, seconds).unionByName(skewed_counts)


def _count_by_join(creations: DataFrame, edits: DataFrame, seconds: int) -> DataFrame:
    """Count follow-ups by joining each creation to the edits in its own time slot and the next."""
    keys = [*_PAGE_KEY, "creator", "created_at"]
    in_window = f"event_time >= created_at AND event_time <= {times.shift('created_at', seconds)}"
    followup_counts = (
        creations.selectExpr(*keys, "explode(array(slot, slot + 1)) AS slot")
        .join(
            edits.withColumn("slot", F.expr(times.slot("event_time", seconds))),
            [*_PAGE_KEY, "slot"],
        )
        .filter(f"user != creator AND {in_window}")
        .groupBy(*keys)
        .agg(
            *named_columns(
                followups="count(DISTINCT event_id)",
                first_followup_at="min(event_time)",
            )
        )
    )
    return (
        creations.select(*keys)
        .join(followup_counts, keys, "left")
        .fillna({"followups": 0})
    )


def _count_by_sweep_line(
    creations: DataFrame, edits: DataFrame, seconds: int
) -> DataFrame:
    """Count follow-ups by mapping each edit to the interval of creation times for which it qualifies.

    A running sum over the interval endpoints gives the count at any creation time.
    """
    window_micros = seconds * times.MICROS_PER_SECOND
    edit_times = edits.select(
        *_PAGE_KEY, "event_id", "user", *named_columns(at=times.micros("event_time"))
    )
    edits = checkpoint(edit_times.distinct())
    query_points = creations.selectExpr(
        *_PAGE_KEY,
        f"explode(array({_WHOLE_PAGE}, {_user_scope_expr('creator')})) AS scope",
        f"{times.micros('created_at')} AS at",
        f"{_CREATION} AS kind",
        "creator AS who",
        "created_at",
    )
    timeline = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [
            query_points,
            _build_interval_deltas(edits, window_micros),
            _with_handover_time(edits),
        ],
    )
    with_aggregates = with_running_aggregates(
        timeline,
        [*_PAGE_KEY, "scope"],
        ["at", "kind", "who"],
        before={"open_spans": RunningAggregate("sum", "step")},
        after={
            "next_edit": RunningAggregate(
                "min", f"if(kind = {_EDIT}, struct(at, who), NULL)"
            ),
            "next_handover": RunningAggregate("min", "handover"),
        },
    )
    other_user_edit_at = "if(next_edit.who != who, next_edit.at, next_handover)"
    first_followup_expr = f"min(if({other_user_edit_at} <= at + {window_micros}, {other_user_edit_at}, NULL))"
    return (
        with_aggregates.filter(f"kind = {_CREATION}")
        .groupBy(*_PAGE_KEY, *named_columns(creator="who"), "created_at")
        .agg(
            *named_columns(
                followups=f"sum(if(scope = {_WHOLE_PAGE}, open_spans, -open_spans))",
                first_followup_at=f"cast(timestamp_micros({first_followup_expr}) AS timestamp_ntz)",
            )
        )
    )


def _user_scope_expr(user_column: str) -> str:
    return f"concat('user:', {user_column})"


def _build_interval_deltas(edits: DataFrame, window_micros: int) -> DataFrame:
    """Emit +1 and -1 deltas at the endpoints of the creation-time intervals in which each event id counts.

    Duplicates of an id may differ in time and user. The id is attributed to its first occurrence in a
    creation's follow-up window, and counts as that user's own edit only if the window contains no
    duplicate from another user.
    """
    window_spec = "PARTITION BY wiki, title, event_id ORDER BY at DESC, user DESC"
    intervals = edits.selectExpr(
        "*",
        f"greatest(at - {window_micros}, lead(at) OVER ({window_spec}) + 1) AS opens",
        f"if(lag(user) OVER ({window_spec}) != user, lag(at) OVER ({window_spec}), NULL) AS handover",
    ).selectExpr(
        "*",
        f"greatest(opens, least(at + 1, min(handover) OVER ({window_spec}) - {window_micros})) AS shared",
    )
    endpoints = [
        (_WHOLE_PAGE, "opens", 1),
        (_WHOLE_PAGE, "at + 1", -1),
        (_user_scope_expr("user"), "opens", 1),
        (_user_scope_expr("user"), "shared", -1),
    ]
    structs = ", ".join(
        f"struct({scope} AS scope, {at} AS at, {delta} AS step)"
        for scope, at, delta in endpoints
    )
    return intervals.selectExpr(
        *_PAGE_KEY,
        f"inline(array({structs}))",
        f"{_SPAN_EDGE} AS kind",
        "event_id AS who",
    )


def _with_handover_time(edits: DataFrame) -> DataFrame:
    """Set each edit's `handover` to the time of the page's next edit, if a different user made it."""
    with_next_edit = with_running_aggregates(
        edits.drop("event_id").distinct(),
        _PAGE_KEY,
        ["at", "user"],
        after={"next": RunningAggregate("min", "struct(at, user)")},
    )
    return with_next_edit.selectExpr(
        *_PAGE_KEY,
        f"{_WHOLE_PAGE} AS scope",
        "at",
        f"{_EDIT} AS kind",
        "user AS who",
        "if(next.user != user, next.at, NULL) AS handover",
    )
