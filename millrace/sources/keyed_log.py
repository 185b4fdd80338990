"""The producer's output log: JSON values keyed by wiki and ordered within each key."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.functions.json import JsonDocument
from millrace.operators.batches import MAX_RECORDS, MAX_SECONDS
from millrace.operators.ordered import with_row_number
from millrace.schemas import TIMESTAMP_TYPE, to_ddl
from millrace.session import configure
from millrace.sources import sse

log = logging.getLogger(__name__)

_LOG_SCHEMA = {
    "key": "string",
    "key_position": "bigint",
    "line_id": "bigint",
    "received_at": TIMESTAMP_TYPE,
    "value": "binary",
}


def to_key_value(records: DataFrame) -> DataFrame:
    """Replace `payload` with a `key` and a compact UTF-8 `value`, dropping records that are not JSON objects."""
    document = JsonDocument("payload", ["wiki", "server_name"])
    key_expr = document.text_or("wiki", document.text_or("server_name", "'unknown'"))
    return (
        document.parse(records)
        .filter(document.is_object())
        .select(
            "*",
            *named_columns(key=key_expr, value=f"cast({document.compact()} AS binary)"),
        )
        .drop("payload", *JsonDocument.COLUMNS)
    )


def build_log_entries(lines: DataFrame) -> DataFrame:
    """Convert a captured feed's events to log records, numbered from 1 within each key."""
    keyed_df = to_key_value(sse.frames(lines).drop("connection_id"))
    return with_row_number(keyed_df, ["key"], ["line_id"], "key_position").select(
        *_LOG_SCHEMA
    )


def write(records: DataFrame, path: str) -> None:
    """Write log records to a new directory. Files are sorted by key and position; a hot key spans many files."""
    records.select(*_LOG_SCHEMA).sortWithinPartitions(
        "key", "key_position"
    ).write.parquet(path)


def produce(lines: DataFrame, path: str) -> int:
    """Write a captured feed's events to a new log directory and return the record count."""
    write(build_log_entries(lines), path)
    record_count = read(lines.sparkSession, path).count()
    log.info("produced %d records into %s", record_count, path)
    return record_count


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read all log records under `path`."""
    return (
        configure(spark)
        .read.schema(to_ddl(_LOG_SCHEMA))
        .parquet(path, recursiveFileLookup=True)
    )


def assign_batches(
    entries: DataFrame, max_records: int = MAX_RECORDS, max_seconds: int = MAX_SECONDS
) -> DataFrame:
    """Convert log entries to consumer records, in per-key batches bounded by `max_records` and `max_seconds`.

    Batch boundaries fall at fixed offsets and times, so rereading a log yields the same batches.
    `batch_no` is the `line_id` of the batch's first record.
    """
    batch_keys = f"key, (key_position - 1) div {max_records}, {times.slot('received_at', max_seconds)}"
    return entries.select(
        *named_columns(
            batch_no=f"min(line_id) OVER (PARTITION BY {batch_keys})",
            seq="line_id",
            arrival_ts="received_at",
            payload="string(value)",
        )
    )
