"""Batch and streaming readers for the input tables, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from millrace.schemas import INPUT_TABLES, TIMESTAMP_TYPE, to_ddl
from millrace.session import configure

MAX_BYTES_PER_TRIGGER = 4 << 30

WRITTEN_AT_EXPR = (
    f"cast(_metadata.file_modification_time AS {TIMESTAMP_TYPE}) AS written_at"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a partitioned directory."""
    return (
        configure(spark)
        .read.schema(to_ddl(INPUT_TABLES[name]))
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_stream(
    spark: SparkSession,
    input_dir: str,
    name: str,
    step_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read an input table's Parquet files as a stream. See `read_file_stream`."""
    reader = (
        configure(spark).readStream.schema(to_ddl(INPUT_TABLES[name])).format("parquet")
    )
    return read_file_stream(reader, input_dir, step_bytes)


def read_file_stream(
    reader: DataStreamReader, input_dir: str, step_bytes: int | None = None
) -> DataFrame:
    """Stream files under `input_dir` recursively, oldest first, adding their modification time as `written_at`.

    Each micro-batch reads whole files up to `step_bytes`, so a backlog is split across micro-batches.
    """
    # Raise maxFileAge: by default, Spark skips files more than a week older than the newest file.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if step_bytes is not None:
        options["maxBytesPerTrigger"] = step_bytes
    return reader.load(input_dir, **options).selectExpr("*", WRITTEN_AT_EXPR)
