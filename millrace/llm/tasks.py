"""Helpers for running NumPy code on bounded Arrow batches and materializing intermediate results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import materialize, setting

type Columns = Mapping[str, Any]

# Small enough that the arrays built from one block of text fit in the CPU cache.
BLOCK_BYTES = 1 << 20

_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def expose_library(spark: SparkSession) -> None:
    """Add the library to the workers' PYTHONPATH so they can import it from a checkout without installing it."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_ROOT])


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its upstream shuffle files."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields mappings of column names to arrays."""
    expose_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about `block_bytes` of binary `text`. A single text is never split."""
    for batch in batches:
        block_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // block_bytes
        for start, end in pairwise(find_run_bounds(block_ids)):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each block of `df` produced by `iter_text_blocks`."""
    return map_batches(
        df,
        lambda batches: (
            columns for block in iter_text_blocks(batches) for columns in func(block)
        ),
        schema,
    )


def with_text_result(
    df: DataFrame,
    name: str,
    text: Column,
    func: Callable[[Iterator[list[bytes]]], Iterable[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a struct column computed only from each row's binary `text`, without a shuffle.

    `func` receives blocks of texts and must produce one row per text. No other column is sent to Python.
    """
    expose_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        blocks = (
            block["text"].to_pylist()
            for block in iter_text_blocks(
                [pa.record_batch({"text": texts})], block_bytes
            )
        )
        results = [
            pa.RecordBatch.from_pydict(columns, arrow_schema).to_struct_array()
            for columns in func(blocks)
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    # The explode blocks predicate pushdown, so filtering on the result does not evaluate the UDF twice.
    return df.withColumn(
        name, F.explode(F.array(F.arrow_udf(process_texts, spark_schema)(text)))
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group is split across batches. Group size must be bounded."""
    buffered = []
    for batch in batches:
        merged = pa.concat_batches([*buffered, batch])
        last_group_start = find_run_bounds(merged[key].to_numpy())[-2]
        if last_group_start:
            yield merged.slice(0, last_group_start)
        buffered = [merged.slice(last_group_start)]
    yield from buffered


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges [start, end) into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns, strict=True))
