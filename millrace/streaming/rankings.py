"""Top wikis by event count per sliding window, updated incrementally from partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators.ranking import top_n
from millrace.session import materialize
from millrace.storage.change_log import ChangeLog
from millrace.streaming.job import MicroBatch, StreamJob

_TOTALS_SCHEMA = {"minute": "bigint", "wiki": "string", "events": "bigint"}


class BusiestWikis(StreamJob):
    """Maintains totals per minute and wiki, and re-ranks only the windows that a micro-batch affects.

    Windows slide by one minute and are keyed by the index of their start minute.
    """

    name = "busiest-wikis"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        window_minutes: int = 15,
        limit: int = 10,
    ) -> None:
        self.folder = output_dir
        self.reach = window_minutes - 1
        self.limit = limit
        partitioning = {"day": _minute_to_day_expr("minute")}
        self.totals = ChangeLog(
            spark,
            f"{output_dir}/minute_totals",
            _TOTALS_SCHEMA,
            ["minute", "wiki"],
            partitioning,
        )
        self.ranking = ChangeLog(
            spark,
            f"{output_dir}/ranking",
            _TOTALS_SCHEMA | {"place": "bigint"},
            ["minute", "place"],
            partitioning,
        )

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        minute = times.slot("window_start", times.MINUTE)
        increments = materialize(
            _sum_events_per_minute(
                df.select("wiki", *named_columns(minute=minute, events="event_count"))
            )
        )
        versions = self.totals.versions(
            increments.select(*named_columns(day=_minute_to_day_expr("minute")))
        )
        previous_totals = self.totals.latest(
            versions.join(increments, self.totals.key, "left_semi"), micro_batch.number
        )
        self.totals.put(
            _sum_events_per_minute(previous_totals.unionByName(increments)),
            micro_batch.number,
        )

        window_starts_expr = (
            f"explode(sequence(minute - {self.reach}, minute)) AS minute"
        )
        affected_windows = (
            increments.select("minute")
            .distinct()
            .selectExpr(window_starts_expr)
            .distinct()
        )
        top_wikis = top_n(
            self._span_totals(affected_windows),
            ["events DESC", "wiki"],
            self.limit,
            per=["minute"],
        )
        self.ranking.put(top_wikis, micro_batch.number)

    def read(self) -> DataFrame:
        span_start = named_columns(span_start=times.slot_start("minute", times.MINUTE))
        return self.ranking.read().select(*span_start, "place", "wiki", "events")

    def _span_totals(self, windows: DataFrame) -> DataFrame:
        minutes_expr = f"explode(sequence(minute, minute + {self.reach})) AS minute"
        minutes = windows.selectExpr("minute AS span", minutes_expr)
        versions = self.totals.versions(
            minutes.select(*named_columns(day=_minute_to_day_expr("minute")))
        )
        totals = self.totals.latest(versions.join(minutes, "minute", "left_semi"))
        return _sum_events_per_minute(
            totals.join(minutes, "minute").selectExpr(
                "span AS minute", "wiki", "events"
            )
        )


def _sum_events_per_minute(df: DataFrame) -> DataFrame:
    return df.groupBy("minute", "wiki").agg(*named_columns(events="sum(events)"))


def _minute_to_day_expr(minute: str) -> str:
    return times.day(times.slot_start(minute, times.MINUTE))
