"""Data lake checks that use only the file listing, without reading file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import floor_div, named_columns, quote
from millrace.operators.ranking import latest
from millrace.storage.upkeep import RETENTION_DAYS, TARGET_FILE_BYTES

_PARTITION_DIR_PATTERN = r"\A(events|agg)/dt=(\d{4}-\d\d-\d\d)/hour=(\d\d)/"
_DATA_FILE_PATTERN = _PARTITION_DIR_PATTERN + r"[^/]*\.parquet\z"
_BATCH_FILE_PATTERN = _PARTITION_DIR_PATTERN + r"\1-([0-9a-f]{16})\.parquet\z"


def detect_small_files(
    objects: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Report file counts and bytes per partition, flagging those with too many files for their total size."""
    target_file_count = f"greatest({floor_div(f'sum(size_bytes) + {target_bytes - 1}', target_bytes)}, 1)"
    return (
        _parse_object_keys(objects, _DATA_FILE_PATTERN, "zone", "dt", "hour")
        .groupBy("zone", "dt", "hour")
        .agg(
            *named_columns(
                file_count="count(*)",
                total_bytes="sum(size_bytes)",
                empty_files="count_if(size_bytes = 0)",
                small_files=f"count_if(size_bytes < {target_bytes})",
                target_files=target_file_count,
                needs_compaction=f"count(*) > {target_file_count}",
                last_modified="max(modified_at)",
            )
        )
    )


def find_unpaired_batches(
    objects: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Find batches missing an events or aggregate file (unless expired), or stored in multiple hourly partitions."""
    cutoff = times.shift(
        times.literal(latest(objects, "modified_at")), -retention_days * times.DAY
    )
    problem = f"""CASE WHEN agg_files = 0 THEN 'no_partials'
        WHEN event_files = 0 AND last_modified > {cutoff} THEN 'no_events'
        WHEN hour_count > 1 THEN 'replayed' END"""
    return (
        _parse_object_keys(
            objects, _BATCH_FILE_PATTERN, "zone", "dt", "hour", "batch_id"
        )
        .groupBy("batch_id")
        .agg(
            *named_columns(
                event_files="count_if(zone = 'events')",
                agg_files="count_if(zone = 'agg')",
                hour_count="count(DISTINCT dt, hour)",
                last_modified="max(modified_at)",
            )
        )
        .select("*", *named_columns(problem=problem))
        .filter("problem IS NOT NULL")
    )


def _parse_object_keys(
    objects: DataFrame, pattern: str, *group_names: str
) -> DataFrame:
    """Filter to objects whose key matches `pattern` and extract each capture group into a column."""
    extract_exprs = {
        name: f"regexp_extract(object_key, {quote(pattern)}, {index})"
        for index, name in enumerate(group_names, start=1)
    }
    return objects.filter(f"object_key RLIKE {quote(pattern)}").select(
        "*", *named_columns(**extract_exprs)
    )
