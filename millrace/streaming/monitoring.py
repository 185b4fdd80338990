"""A consumer that records its own throughput, lag and freshness metrics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace import ingest
from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators.batches import WINDOW_SECONDS
from millrace.operators.ranking import latest
from millrace.schemas import TIMESTAMP_TYPE
from millrace.storage.change_log import ChangeLog
from millrace.storage.lake import Lake
from millrace.streaming.consumers import LakeConsumer
from millrace.streaming.job import MicroBatch

_STEP_SCHEMA = {
    "step_no": "bigint",
    "started_at": TIMESTAMP_TYPE,
    "queryable_at": TIMESTAMP_TYPE,
    "record_count": "bigint",
    "step_ms": "bigint",
    "events_per_second": "double",
    "processed_up_to": TIMESTAMP_TYPE,
    "lag_ms": "bigint",
    "queryable_after_ms": "bigint",
}

_PROGRESS_SCHEMA = dict.fromkeys(
    ("batch_no", "record_count", "enriched", "step_no", "lag_ms"), "bigint"
)

_STEP_PARTITIONING = {"thousand": "string(step_no div 1000)"}


class MonitoredConsumer(LakeConsumer):
    """Ingests complete source batches, with metrics per micro-batch in `steps` and per source batch in `progress`.

    `events_per_second` is records ingested per second of processing. `lag_ms` is the latest arrival
    time available after the micro-batch minus the latest processed, so it is 0 once the stream has caught
    up. `queryable_after_ms` is the time from writing the micro-batch's oldest file to finishing its load.

    `get_latest_arrival` returns the latest available arrival time. It may skip files written before the given time.
    """

    name = "records"

    def __init__(
        self,
        lake: Lake,
        get_latest_arrival: Callable[[datetime], datetime | None],
        window_seconds: int = WINDOW_SECONDS,
    ) -> None:
        super().__init__(lake, window_seconds)
        self._tip = get_latest_arrival
        self.steps = ChangeLog(
            lake.spark,
            f"{lake.root}/freshness",
            _STEP_SCHEMA,
            ["step_no"],
            _STEP_PARTITIONING,
        )
        key_cols = ["step_no", "batch_no"]
        self.progress = ChangeLog(
            lake.spark,
            f"{lake.root}/progress",
            _PROGRESS_SCHEMA,
            key_cols,
            _STEP_PARTITIONING,
        )

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        started_at = times.literal(datetime.now(UTC))
        count, max_arrival, min_written_at = df.selectExpr(
            "count(*)", "max(arrival_ts)", "min(written_at)"
        ).first()
        if not count:
            return
        summaries = ingest.load_records(df, self.lake, self.window_seconds)
        queryable_at = times.literal(datetime.now(UTC))

        previous_max_arrival = latest(
            self.steps.versions().filter(f"step_no < {micro_batch.number}"),
            "processed_up_to",
        )
        processed_up_to = f"greatest({times.literal(max_arrival)}, {times.literal(previous_max_arrival)})"
        available_up_to = (
            f"greatest({times.literal(self._tip(min_written_at))}, {processed_up_to})"
        )
        lag_cols = named_columns(
            step_no=f"{micro_batch.number}L",
            lag_ms=times.millis_between(processed_up_to, available_up_to),
        )
        metric_cols = named_columns(
            started_at=started_at,
            queryable_at=queryable_at,
            record_count=f"{count}L",
            step_ms=times.millis_between(started_at, queryable_at),
            events_per_second=f"try_divide({count}, {times.exact_seconds_between(started_at, queryable_at)})",
            processed_up_to=processed_up_to,
            queryable_after_ms=times.millis_between(
                times.literal(min_written_at), queryable_at
            ),
        )
        self.progress.put(
            summaries.select(
                "*", *lag_cols, *named_columns(record_count="received + undecodable")
            ),
            micro_batch.number,
        )
        self.steps.put(
            self.lake.spark.range(1).select(*lag_cols, *metric_cols), micro_batch.number
        )

    def read(self) -> DataFrame:
        return self.steps.read()


def newest_arrival(
    spark: SparkSession, inbox: str, written_since: datetime
) -> datetime | None:
    """Return the latest `arrival_ts` among the files in `inbox` written at or after `written_since`."""
    modified_after = (written_since - timedelta(seconds=1)).isoformat(
        timespec="seconds"
    )
    reader = spark.read.schema(f"arrival_ts {TIMESTAMP_TYPE}")
    return latest(
        reader.parquet(inbox, recursiveFileLookup=True, modifiedAfter=modified_after),
        "arrival_ts",
    )
