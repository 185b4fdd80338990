"""Pack document pieces into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces are hash-partitioned into pools of bounded size, and each pool is packed independently from
its length histogram. Pools are large enough to fill nearly every sequence exactly.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import named_columns
from millrace.llm.documents import temp_column_name
from millrace.llm.tasks import expose_library, store
from millrace.llm.tokens import TOKEN_DTYPE
from millrace.operators.joins import skew_safe_join


def pack_sequences(
    pieces: DataFrame, capacity: int, pool_pieces: int = 1 << 15
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    The input requires `doc_id`, `start` and a `length` between 1 and `capacity`, as produced by
    `tokenize_and_split`. Other columns pass through unless they share a name with an output column.
    Sequence ids are unique but not consecutive. Ties on length are broken by `doc_id` and `start`,
    so the result is independent of partitioning as long as document ids are unique. Pieces with
    duplicate or null ids are still packed. Empty input returns no rows.
    """
    row_id_col = temp_column_name()
    indexed_df = store(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    lengths_df = indexed_df.select(
        F.col(row_id_col).alias("piece"), "doc_id", "start", "length"
    )
    num_pools = max(1, -(-lengths_df.count() // pool_pieces))

    # Duplicate (doc_id, start) keys could skew a pool, so partition those pieces by row id instead.
    lengths_df = lengths_df.withColumn("draw", F.xxhash64("doc_id", "start"))
    duplicate_keys_df = lengths_df.groupBy("draw").count().filter("count > 1")
    pool_expr = f"pmod(if(count IS NULL, draw, xxhash64(piece)), {num_pools})"
    pooled_df = skew_safe_join(
        lengths_df, duplicate_keys_df, ["draw"], "left"
    ).withColumn("pool", F.expr(pool_expr))

    expose_library(pieces.sparkSession)
    assignments_df = pooled_df.groupBy("pool").applyInArrow(
        lambda table: _pack_pool(table, capacity),
        "piece long, sequence_id long, offset long",
    )
    return indexed_df.join(
        assignments_df.withColumnRenamed("piece", row_id_col), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate the token `ids` of packed pieces into one row per `sequence_id`.

    `n_tokens` excludes padding, and `offsets` holds the start of each piece for attention masks.
    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        *named_columns(
            pieces="sort_array(collect_list(struct(offset, ids)))",
            n_tokens="sum(length)",
        )
    )
    concat_expr = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
    byte_length_expr = f"int(if(bit_count(n_tokens) = 1, n_tokens, {capacity}) * {TOKEN_DTYPE.itemsize})"
    padded_expr = f"rpad({concat_expr}, {byte_length_expr}, X'{np.array(pad_id, TOKEN_DTYPE).tobytes().hex()}')"
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        *named_columns(offsets="pieces.offset", ids=padded_expr),
    )


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (multiset of lengths, sequence count) pairs until the length histogram is exhausted.

    Each sequence starts with the longest remaining piece, since long pieces are the hardest to
    place late, and is then filled as close to `capacity` as the other pieces allow.
    """
    remaining = dict(histogram)
    lengths = sorted(remaining)
    if lengths and not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = solve_subset_sum(lengths, remaining, capacity - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, num_sequences


def solve_subset_sum(
    lengths: Sequence[int], available: Mapping[int, int], capacity: int
) -> Counter:
    """Return the multiset of `lengths` with the largest sum within `capacity`, preferring longer ones.

    `lengths` must be sorted. Bit s of `reachable` is set if the sum s is achievable. Each length's
    count is split into groups of 1, 2, 4 and so on (binary splitting), which can sum to any count.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    transitions = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        remaining_count = min(available[length], capacity // length)
        group_size = 1
        while remaining_count:
            count = min(group_size, remaining_count)
            transitions.append((reachable, length, count))
            reachable |= (reachable << length * count) & capacity_mask
            remaining_count = remaining_count - count
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for prev_reachable, length, count in reversed(transitions):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += count
            remaining_sum -= length * count
    return selected


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "start", "piece")]
    )
    length_stats = np.unique(
        pool["length"].to_numpy(), return_index=True, return_counts=True
    )
    lengths, first_indices, counts = (values.tolist() for values in length_stats)
    next_row = dict(zip(lengths, first_indices, strict=True))
    sequence_ids, offsets = np.empty((2, len(pool)), np.int64)
    next_id = pool["pool"][0].as_py() << 32
    for pattern, num_sequences in generate_packing_patterns(
        dict(zip(lengths, counts, strict=True)), capacity
    ):
        offset = 0
        for length in sorted(pattern.elements(), reverse=True):
            rows = slice(next_row[length], next_row[length] + num_sequences)
            sequence_ids[rows], offsets[rows] = (
                np.arange(next_id, next_id + num_sequences),
                offset,
            )
            next_row[length] += num_sequences
            offset += length
        next_id += num_sequences
    return pa.table(
        {"piece": pool["piece"], "sequence_id": sequence_ids, "offset": offsets}
    )
