"""Page-level tables, updated incrementally from events that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.pages import IS_PAGE_CHANGE, PAGE_KEY
from millrace.functions import times
from millrace.functions.columns import named_columns, struct
from millrace.operators.followups import count_followups
from millrace.operators.joins import skew_safe_join
from millrace.schemas import EVENT, TIMESTAMP_TYPE
from millrace.session import materialize, run_concurrently
from millrace.storage.change_log import (
    ChangeLog,
    find_partitions_to_compact,
    is_compaction_due,
)
from millrace.storage.table import Table
from millrace.streaming.job import MicroBatch, StreamJob

_PAGE_KEY_SCHEMA = dict.fromkeys(PAGE_KEY, "string")


class PageState(StreamJob):
    """Maintains each page's latest known state. A late event never overwrites a newer one.

    Each micro-batch appends partial states from its own events without reading the table. These are
    merged on read and during periodic compaction. Row order and duplicates do not affect the merge.
    """

    name = "page-state"

    _STATE = _PAGE_KEY_SCHEMA | {
        "last_event_id": "string",
        "last_event_time": TIMESTAMP_TYPE,
        "last_user": "string",
        "page_length": "bigint",
        "first_event_time": TIMESTAMP_TYPE,
        "created_at": TIMESTAMP_TYPE,
    }

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.folder = output_dir
        self.pages = Table(
            spark,
            f"{output_dir}/pages",
            self._STATE | {"part": "string"},
            ["part"],
            sort_by=PAGE_KEY,
        )

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        states = df.filter(IS_PAGE_CHANGE).select(
            *PAGE_KEY,
            *named_columns(
                last_event_id="event_id",
                last_event_time="event_time",
                last_user="user",
                page_length="length_new",
                first_event_time="event_time",
                created_at="if(event_type = 'new', event_time, NULL)",
            ),
        )
        self.pages.append(self._fold(states))
        if is_compaction_due(micro_batch.number):
            self.pages.rewrite(find_partitions_to_compact(self.pages), self._fold)

    def read(self) -> DataFrame:
        return self._fold(self.pages.read()).select(*self._STATE)

    def _fold(self, states: DataFrame) -> DataFrame:
        last_event = struct(
            ["last_event_time", "last_event_id", "page_length", "last_user"]
        )
        min_exprs = {
            name: f"min({name})" for name in ("first_event_time", "created_at")
        }
        merged = states.groupBy(*PAGE_KEY).agg(
            *named_columns(latest=f"max({last_event})", **min_exprs)
        )
        return merged.select(
            *PAGE_KEY, "latest.*", *min_exprs, *named_columns(part="'all'")
        )


class NewPageFollowups(StreamJob):
    """Tracks each page creation and the edits made by other users within the following hour.

    Either side may arrive first, so edits are also stored, partitioned by event day. A micro-batch
    recomputes counts only for creations in the (page, hour) buckets that its rows can affect.
    """

    name = "followups"

    _PLACE = {"slot": "bigint", "day": "string"}
    _EDIT = _PAGE_KEY_SCHEMA | {
        name: EVENT[name] for name in ("event_id", "event_time", "user")
    }
    _CREATION = _PAGE_KEY_SCHEMA | {"creator": "string", "created_at": TIMESTAMP_TYPE}
    _RESULT = _CREATION | {"followups": "bigint", "first_followup_at": TIMESTAMP_TYPE}
    _CREATED_IN = times.slot("created_at", times.HOUR)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.folder = output_dir
        self.edits = Table(
            spark, f"{output_dir}/edits", self._EDIT | self._PLACE, ["day"]
        )
        partitioning = {"day": times.day("created_at")}
        self.creations = ChangeLog(
            spark,
            f"{output_dir}/creations",
            self._RESULT,
            list(self._CREATION),
            partitioning,
        )

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        time_bucket_cols = named_columns(
            slot=times.slot("event_time", times.HOUR), day=times.day("event_time")
        )
        changes = df.filter(f"{IS_PAGE_CHANGE} AND user IS NOT NULL").select(
            "*", *time_bucket_cols
        )
        new_edits = changes.filter("event_type = 'edit'")
        new_creations = changes.filter("event_type = 'new'").select(
            *PAGE_KEY, "user", "event_time"
        )
        affected_creations, _ = run_concurrently(
            df.sparkSession,
            lambda: materialize(
                self._followed_by(new_edits).union(new_creations).distinct()
            ),
            lambda: self.edits.append(new_edits),
        )
        followup_counts = count_followups(
            affected_creations, self._edits_after(affected_creations), times.HOUR
        )
        self.creations.put(followup_counts, micro_batch.number)

    def read(self) -> DataFrame:
        return self.creations.read()

    def _followed_by(self, edits: DataFrame) -> DataFrame:
        """Return stored creations in the same hour bucket as an edit to their page, or in the previous one."""
        hours = edits.selectExpr(
            *PAGE_KEY, "explode(array(slot - 1, slot)) AS slot"
        ).distinct()
        creations = self.creations.versions(self._days(hours)).select(
            "*", *named_columns(slot=self._CREATED_IN)
        )
        return skew_safe_join(creations, hours, hours.columns, "left_semi").select(
            *self._CREATION
        )

    def _edits_after(self, creations: DataFrame) -> DataFrame:
        """Return stored edits in the same hour bucket as a creation of their page, or in the next one."""
        hours_expr = (
            f"explode(array({self._CREATED_IN}, {self._CREATED_IN} + 1)) AS slot"
        )
        hours = creations.selectExpr(*PAGE_KEY, hours_expr)
        return skew_safe_join(
            self.edits.read_partitions(self._days(hours)),
            hours.distinct(),
            hours.columns,
            "left_semi",
        )

    def _days(self, hours: DataFrame) -> DataFrame:
        return hours.select(
            *named_columns(day=times.day(times.slot_start("slot", times.HOUR)))
        )
