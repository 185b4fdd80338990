"""Streaming producer that writes captured feed lines to an append-only keyed log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.columns import named_columns
from millrace.operators.joins import skew_safe_join
from millrace.schemas import INPUT_TABLES
from millrace.session import materialize, run_concurrently
from millrace.sources import keyed_log, sse
from millrace.storage.change_log import ChangeLog
from millrace.storage.files import FileSystem
from millrace.streaming.job import MicroBatch, StreamJob

log = logging.getLogger(__name__)

_FEED_LINE_SCHEMA = INPUT_TABLES["feed_lines"]


class Producer(StreamJob):
    """Appends the SSE frames each micro-batch completes to the log in `folder`. Expects lines in `line_id` order.

    Two small tables hold state between micro-batches: the data lines of incomplete frames, and
    the last position of each key. If the folder already contains a log, the job appends to it.
    """

    name = "producer"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark, self.folder = spark, output_dir
        self._files = FileSystem(spark, output_dir)
        self._files.make_folder(output_dir)
        self.open_lines = ChangeLog(
            spark,
            f"{self.home}/open_lines",
            _FEED_LINE_SCHEMA,
            ["connection_id", "line_id"],
        )
        self.ends = ChangeLog(
            spark, f"{self.home}/ends", {"key": "string", "end": "bigint"}, ["key"]
        )

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        segment_name = f"step-{micro_batch.number:09d}"
        if micro_batch.number == 1 and not self._files.exists(
            f"{self.folder}/{segment_name}"
        ):
            self.ends.put(_get_last_positions(self.read()), version=0)
        line_versions = self.open_lines.versions().join(
            df.select("connection_id").distinct(), "connection_id", "left_semi"
        )
        buffered_lines = materialize(
            self.open_lines.latest(line_versions, micro_batch.number)
        )
        lines = buffered_lines.unionByName(df.select(*_FEED_LINE_SCHEMA))

        def write_segment(path: str) -> None:
            last_positions = self.ends.latest(self.ends.versions(), micro_batch.number)
            records = skew_safe_join(
                keyed_log.build_log_entries(lines), last_positions, ["key"], "left"
            )
            position_expr = "key_position + coalesce(end, 0) AS key_position"
            keyed_log.write(
                records.selectExpr("* EXCEPT (key_position)", position_expr), path
            )

        self._files.write_once(segment_name, write_segment)
        appended = keyed_log.read(df.sparkSession, f"{self.folder}/{segment_name}")
        record_count, _, _ = run_concurrently(
            df.sparkSession,
            appended.count,
            lambda: self.ends.put(_get_last_positions(appended), micro_batch.number),
            lambda: self.open_lines.put(
                sse.open_frames(lines), micro_batch.number, removed=buffered_lines
            ),
        )
        log.info(
            "step %d produced %d records into %s",
            micro_batch.number,
            record_count,
            self.folder,
        )

    def read(self) -> DataFrame:
        return keyed_log.read(self.spark, self.folder)


def _get_last_positions(records: DataFrame) -> DataFrame:
    return records.groupBy("key").agg(*named_columns(end="max(key_position)"))
