"""Track consumer lag incidents from the initial alarm to resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.health import (
    LAG_ALARM_MINUTES,
    LAG_LIMIT_MS,
    compute_max_lag_per_minute,
)
from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators.ranking import latest
from millrace.operators.sessions import with_island_ids
from millrace.schemas import TIMESTAMP_TYPE
from millrace.storage.change_log import ChangeLog
from millrace.streaming.job import MicroBatch, StreamJob

_STREAKS_SCHEMA = {
    "consumer": "string",
    "first_minute": TIMESTAMP_TYPE,
    "last_minute": TIMESTAMP_TYPE,
    "raised_at": TIMESTAMP_TYPE,
    "peak_lag_ms": "bigint",
    "ongoing": "boolean",
}


class LagIncidents(StreamJob):
    """Maintains one row per streak of minutes over the lag limit, from a call log ordered by `processed_at`.

    Once a streak reaches the alarm duration, it becomes an incident and its `raised_at` is set.
    """

    name = "lag-incidents"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        limit_ms: int = LAG_LIMIT_MS,
        minutes: int = LAG_ALARM_MINUTES,
    ) -> None:
        self.folder = output_dir
        self.streaks = ChangeLog(
            spark,
            f"{output_dir}/lag_streaks",
            _STREAKS_SCHEMA,
            ["consumer", "first_minute"],
        )
        self.limit_ms = limit_ms
        self.minutes = minutes

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        max_processed_at = latest(df, "processed_at")
        if max_processed_at is None:
            return
        minute = times.slot_start("minute", times.MINUTE)
        breaches = (
            compute_max_lag_per_minute(df)
            .filter(f"max_lag_ms > {self.limit_ms}")
            .select(
                "consumer",
                *named_columns(
                    first_minute=minute, last_minute=minute, peak_lag_ms="max_lag_ms"
                ),
            )
        )
        # A streak that ended more than a minute before the micro-batch's first call is final.
        min_processed_at = times.literal(df.selectExpr("min(processed_at)").first()[0])
        is_open = f"ongoing OR last_minute > {times.shift(min_processed_at, -2 * times.MINUTE)}"
        open_streaks = self.streaks.latest(
            self.streaks.versions(), micro_batch.number
        ).filter(is_open)
        merged = self._join(
            open_streaks.select(*breaches.columns).union(breaches),
            times.literal(max_processed_at),
        )
        self.streaks.put(merged, micro_batch.number, removed=open_streaks)

    def read(self) -> DataFrame:
        return self.streaks.read().filter("raised_at IS NOT NULL")

    def _join(self, streaks: DataFrame, max_processed_at: str) -> DataFrame:
        first_slot = times.slot("first_minute", times.MINUTE)
        last_slot = times.slot("last_minute", times.MINUTE)
        alarm_time = times.shift("min(first_minute)", self.minutes * times.MINUTE)
        return (
            with_island_ids(streaks, "consumer", first_slot, last_slot, gap=2)
            .groupBy("consumer", "island")
            .agg(
                *named_columns(
                    first_minute="min(first_minute)",
                    last_minute="max(last_minute)",
                    raised_at=f"if(max({last_slot}) - min({first_slot}) + 1 >= {self.minutes}, {alarm_time}, NULL)",
                    peak_lag_ms="max(peak_lag_ms)",
                    ongoing=f"max({last_slot}) >= {times.slot(max_processed_at, times.MINUTE)}",
                )
            )
        )
