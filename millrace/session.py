"""Spark session configuration and the shared directory for intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from millrace.storage.files import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

REQUIRED_SETTINGS = {
    # Stored timestamps without a time zone are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # The feed contains duplicate JSON keys; the last value takes precedence.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A type mismatch in one field must not null out the other fields.
    "spark.sql.json.enablePartialResults": "true",
    # The only timestamp encoding whose Parquet statistics Spark uses to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small micro-batch still spans many hourly partitions, which a single task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# These must be set before the session starts.
DEPLOYMENT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streams checkpoint on every micro-batch, so unused checkpoints must be cleaned up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_intermediates: ContextVar[list[str]] = ContextVar("intermediates")


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session configured for long-running jobs; `settings` override the defaults."""
    options = DEPLOYMENT_SETTINGS | (settings or {})
    return configure(
        SparkSession.builder.appName("millrace").config(map=options).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings. Every reader in the library calls this."""
    defaults = {
        key: value
        for key, value in PREFERRED_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (REQUIRED_SETTINGS | defaults).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="millrace-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/millrace/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like `checkpoint`, but write Parquet so the planner has an accurate size for broadcast decisions."""
    spark = df.sparkSession
    path = new_work_dir(spark, "intermediate")
    _intermediates.get([]).append(path)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `materialize` created within the block.

    Use this around code that writes out its results. Directories created outside such a block are
    retained, because a returned DataFrame may still read from them.
    """
    scratch_dirs: list[str] = []
    token = _intermediates.set(scratch_dirs)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in scratch_dirs:
            FileSystem(spark, path).delete(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results. Wait for all before raising any error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
