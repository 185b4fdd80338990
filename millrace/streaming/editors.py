"""Incremental sessionization of user activity, with support for out-of-order events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators.sessions import (
    SESSION_GAP_SECONDS,
    sessionize,
    aggregate_slot_spans,
)
from millrace.schemas import EVENT, TIMESTAMP_TYPE
from millrace.session import materialize, run_concurrently
from millrace.storage.change_log import ChangeLog
from millrace.storage.table import Table
from millrace.streaming.job import MicroBatch, StreamJob

_ACTIVITY_SCHEMA = {
    name: EVENT[name]
    for name in ("user", "event_time", "event_id", "event_type", "wiki", "is_bot")
}

_SESSION_SCHEMA = {
    "user": "string",
    "session_start": TIMESTAMP_TYPE,
    "session_end": TIMESTAMP_TYPE,
    "events": "bigint",
    "edits": "bigint",
    "wikis": "bigint",
    "any_bot": "boolean",
}


class EditorSessions(StreamJob):
    """Recomputes only the sessions that overlap or are adjacent to a micro-batch's events.

    Distinct counts are not additive when sessions merge, so the underlying activity is also stored,
    partitioned by event day; duplicate activity rows are harmless. Time is bucketed into slots of one
    session gap. Sessions are partitioned by end day, so a micro-batch prunes those that ended before it.
    Stored activity is read only to recompute the sessions that a micro-batch reopens.
    """

    name = "sessions"

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        self.folder, self.gap_seconds = path, gap_seconds
        self.activity = Table(
            spark,
            f"{path}/activity",
            _ACTIVITY_SCHEMA | {"slot": "bigint", "day": "string"},
            ["day"],
        )
        key_cols = ["user", "session_start", "session_end"]
        self.sessions = ChangeLog(
            spark,
            f"{path}/sessions",
            _SESSION_SCHEMA,
            key_cols,
            {"day": times.day("session_end")},
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select only the required columns. Spark plans the micro-batch scan before `apply` can prune any."""
        return stream_df.select(*_ACTIVITY_SCHEMA)

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        incoming_df = df.filter("user IS NOT NULL").select(*_ACTIVITY_SCHEMA)
        incoming_slots_df = materialize(
            aggregate_slot_spans(incoming_df, self.gap_seconds)
        )
        affected_sessions_df = materialize(
            self._adjoining(incoming_slots_df, micro_batch)
        )
        span_cols = named_columns(
            first_at=times.micros("session_start"), last_at=times.micros("session_end")
        )
        reopened_slots_df = affected_sessions_df.select(
            "user", self._slots_covered(margin=0), *span_cols
        )
        # List the files before this micro-batch appends its own, so that they are not read back.
        activity_df = self.activity.read_partitions(self._days(reopened_slots_df))
        history_df = activity_df.join(
            reopened_slots_df, ["user", "slot"], "left_semi"
        ).select(*_ACTIVITY_SCHEMA)
        recomputed_df = sessionize(
            incoming_df.union(history_df),
            self.gap_seconds,
            incoming_slots_df.unionByName(reopened_slots_df),
        )
        time_bucket_cols = named_columns(
            slot=self._slot("event_time"), day=times.day("event_time")
        )
        run_concurrently(
            df.sparkSession,
            lambda: self.activity.append(incoming_df.select("*", *time_bucket_cols)),
            lambda: self.sessions.put(
                recomputed_df, micro_batch.number, removed=affected_sessions_df
            ),
        )

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _adjoining(self, slots_df: DataFrame, micro_batch: MicroBatch) -> DataFrame:
        """Return the keys of sessions from earlier micro-batches that overlap or are adjacent to the given slots."""
        first_day_expr = times.day(times.slot_start("min(slot) - 1", self.gap_seconds))
        first_day = F.lit(slots_df.selectExpr(first_day_expr).first()[0]).cast("date")
        recent_df = self.sessions.versions().filter(
            F.col("day").cast("date") >= first_day
        )
        user_sessions_df = self.sessions.latest(
            recent_df.join(slots_df.select("user").distinct(), "user", "left_semi"),
            micro_batch.number,
        )
        session_slots_df = user_sessions_df.select(
            *self.sessions.key, self._slots_covered(margin=1)
        )
        return (
            session_slots_df.join(slots_df, ["user", "slot"], "left_semi")
            .drop("slot")
            .distinct()
        )

    def _slots_covered(self, margin: int) -> Column:
        start_slot = self._slot("session_start")
        end_slot = self._slot("session_end")
        return F.expr(
            f"explode(sequence({start_slot} - {margin}, {end_slot} + {margin})) AS slot"
        )

    def _days(self, slots_df: DataFrame) -> DataFrame:
        start_day, end_day = (
            times.day(times.slot_start(bound, self.gap_seconds))
            for bound in ("slot", "slot + 1")
        )
        return slots_df.selectExpr(f"explode(array({start_day}, {end_day})) AS day")

    def _slot(self, timestamp_expr: str) -> str:
        return times.slot(timestamp_expr, self.gap_seconds)
