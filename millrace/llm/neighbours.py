"""Find rows with duplicate keys in a large table of mostly unique keys, using a single sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.tasks import Columns, batch_to_columns, map_batches, find_run_bounds
from millrace.llm.words import mix64

PIECE_ROWS = 512


def find_rows_with_duplicate_key(
    df: DataFrame, chunk_size: int = PIECE_ROWS
) -> DataFrame:
    """Sort rows of integers by all columns, and keep those whose key (the first column) matches an adjacent row.

    The other columns spread a hot key over many tasks. Batches are processed independently, so the
    rows at both ends are always kept. A run of equal keys is split into chunks of at most `chunk_size` rows.
    `piece` is 0 if the chunk is known to contain its whole run, and otherwise a hash of its first row.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            bounds = find_run_bounds(batch[0].to_numpy())
            sizes = np.diff(bounds)
            may_be_split = sizes > chunk_size
            may_be_split[[0, -1]] = True
            run_ids = np.repeat(np.arange(len(sizes)), sizes)
            keep_idx = np.flatnonzero((may_be_split | (sizes > 1))[run_ids])
            chunk_starts = (
                keep_idx - (keep_idx - bounds[run_ids[keep_idx]]) % chunk_size
            )
            chunk_hashes = np.zeros(len(keep_idx), np.uint64)
            for column in batch.columns:
                chunk_hashes = mix64(
                    chunk_hashes + column.to_numpy()[chunk_starts].astype(np.uint64)
                )
            yield batch_to_columns(batch.take(keep_idx)) | {
                "piece": np.where(
                    may_be_split[run_ids[keep_idx]], chunk_hashes.view(np.int64) | 1, 0
                )
            }

    sorted_df = df.repartitionByRange(*df.columns).sortWithinPartitions(*df.columns)
    return map_batches(sorted_df, filter_batches, f"{df.schema.toDDL()}, piece long")
