"""Deterministic batch ids derived only from the set of event ids, so retries can be detected.

A batch id is the first 16 hex digits of the SHA-1 of the batch's sorted event ids, joined by '|'.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.schemas import BATCH, to_ddl

_DIGITS = 16

EMPTY_BATCH_ID = hashlib.sha1().hexdigest()[:_DIGITS]


def batch_id_from_array(sorted_ids: str) -> str:
    """Return a SQL expression that computes the batch id from a sorted array of event ids."""
    return f"left(sha1(array_join({sorted_ids}, '|')), {_DIGITS})"


def batch_ids_from_rows(event_ids: DataFrame) -> DataFrame:
    """Compute `batch_id` for batches of any size, given one row per batch and `event_id`.

    Ids are sorted and concatenated into chunks in parallel. SHA-1 cannot be parallelized, so each
    batch's chunks are then streamed through a single task in constant memory.
    """
    keys = list(BATCH)

    def concat_ids(arrow_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrow_batch in arrow_batches:
            grouped = (
                pa.table(arrow_batch)
                .group_by(keys, use_threads=False)
                .aggregate([("event_id", "list")])
            )
            id_lists = grouped["event_id_list"]
            chunks = grouped.select(keys).append_column(
                "first_id", pc.list_element(id_lists, 0)
            )
            yield from chunks.append_column(
                "text", pc.binary_join(id_lists, b"|")
            ).to_batches()

    def hash_chunks(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        all_chunks = (
            chunk for arrow_batch in arrow_batches for chunk in arrow_batch.to_pylist()
        )
        for batch_key, chunks in groupby(
            all_chunks, lambda chunk: {name: chunk[name] for name in keys}
        ):
            sha1 = hashlib.sha1(next(chunks)["text"])
            for chunk in chunks:
                sha1.update(b"|" + chunk["text"])
            yield pa.RecordBatch.from_pylist(
                [batch_key | {"batch_id": sha1.hexdigest()[:_DIGITS]}]
            )

    return (
        event_ids.selectExpr(*keys, "binary(event_id) AS event_id")
        .repartitionByRange(*keys, "event_id")
        .sortWithinPartitions(*keys, "event_id")
        .mapInArrow(concat_ids, f"{to_ddl(BATCH)}, first_id binary, text binary")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "first_id")
        .mapInArrow(hash_chunks, f"{to_ddl(BATCH)}, batch_id string")
    )
