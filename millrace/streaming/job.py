"""Base class for streaming jobs.

No job sets a watermark, because late events must always be counted. Results are persisted in tables
next to the stream's checkpoint, and retrying a micro-batch after a failure is idempotent.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from typing import ClassVar, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.session import scratch_scope, setting
from millrace.storage.files import FileSystem

log = logging.getLogger(__name__)

TRIGGER_INTERVAL = "30 seconds"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class MicroBatch(NamedTuple):
    """A micro-batch's 1-based step number, and whether a previous attempt may have written output."""

    number: int
    may_be_repeat: bool = True


class StreamJob(ABC):
    """Incrementally updates the tables in `folder` from any streaming DataFrame."""

    name: ClassVar[str]
    folder: str

    @property
    def home(self) -> str:
        """Directory that stores the stream's progress. A new run on the same folder resumes from it."""
        return f"{self.folder}/_streams/{self.name}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, where a job can use Spark's state store."""
        return stream

    @abstractmethod
    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        """Write one micro-batch. Retrying the latest micro-batch must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(
        self, stream: DataFrame, interval: str | None = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Trigger a micro-batch every `interval`. If it is None, process all available data and stop."""
        spark = stream.sparkSession
        checkpoint_dir = f"{self.home}/checkpoint"
        # Spark logs offsets before running a micro-batch, so only those in the offset log can have started.
        fs = FileSystem(spark, checkpoint_dir)
        logged_batch_ids = {
            path.rpartition("/")[2] for path in fs.find(f"{fs.root}/offsets/*")
        }

        def process_micro_batch(df: DataFrame, batch_id: int) -> None:
            try:
                self._attempt(
                    df,
                    MicroBatch(
                        batch_id + 1, may_be_repeat=str(batch_id) in logged_batch_ids
                    ),
                )
            except (OSError, Py4JJavaError, PySparkException) as error:
                # Table maintenance may have swapped a partition while the micro-batch was reading it.
                log.warning(
                    "step %d of %s is tried again after: %.200s",
                    batch_id + 1,
                    self.name,
                    error,
                )
                self._attempt(df, MicroBatch(batch_id + 1))

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_micro_batch)
        )
        # Without a watermark, state outgrows the heap, so use RocksDB unless the session sets another provider.
        with setting(
            spark,
            _STATE_STORE_PROVIDER_KEY,
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
        ):
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        # With artifact isolation, every start gets a new class loader and recompiles all generated code.
        with setting(
            stream.sparkSession, "spark.sql.artifact.isolation.enabled", "false"
        ):
            self.start(stream, interval=None).awaitTermination()

    def _attempt(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        spark = df.sparkSession
        # Spark disables AQE in stateful streams, but the queries within a micro-batch need it to handle skew.
        with setting(spark, "spark.sql.adaptive.enabled", "true"), scratch_scope(spark):
            self.apply(df, micro_batch)
