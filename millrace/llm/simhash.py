"""Near-duplicate detection with SimHash (Charikar, 2002) and pivot-based candidate pruning.

Hamming distances to a fixed set of pivots are computed for every distinct fingerprint. By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound
on their own distance, so most pairs are pruned and only the remaining candidates are verified.

Pivot distances cluster around 32, which makes them a poor partition key. Fingerprints are therefore
bucketed into cells first: if the bits are split into d + 1 bands, two fingerprints that differ in at
most d bits match on at least one band. Oversized cells are split again on their remaining bits, so
cell size is bounded without missing any near-duplicate pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import named_columns
from millrace.llm.documents import (
    KEY,
    KEY_SCHEMA,
    key_columns,
    temp_column_name,
    to_utf8_bytes,
    with_results,
)
from millrace.llm.links import EDGE_SCHEMA, UnionFind
from millrace.llm.tasks import (
    Columns,
    batch_to_columns,
    map_batches,
    map_texts,
    store,
    rebatch_by_group,
)
from millrace.llm.words import mix64
from millrace.operators.graph import connected_components
from millrace.operators.joins import skew_safe_join

SEED = 42
PIVOTS = mix64(np.arange(1, 33, dtype=np.uint64))

_SHINGLES_PER_STEP = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text: the bits set in over half of its XXH64 shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 4096,
) -> DataFrame:
    """Add a hexadecimal `fingerprint`, `component_id` and `component_size` to each document.

    Text is split on ASCII whitespace and only A to Z are lowercased; a text shorter than a shingle
    counts as one shingle. Documents are connected if their fingerprints differ in at most
    `max_distance` bits. `component_id` is the smallest document id in the component, and is null only
    if all its ids are null. Null and empty texts have fingerprint zero and are matched like any other.
    See `documents` for other edge cases.
    """
    components = _find_components(docs, shingle_words, max_distance, cell_size)
    hex_columns = named_columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")
    return with_results(
        docs, components.select(*KEY, *hex_columns, "component_id", "component_size")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 4096,
) -> DataFrame:
    """Keep one unmodified row per component of `group_near_duplicates`.

    The row comes from the component's first document. If that document has several rows, the one
    whose JSON representation sorts first is kept.
    """
    first_docs = _find_components(docs, shingle_words, max_distance, cell_size).filter(
        "is_first"
    )
    first_docs = store(first_docs.select(*KEY, "copies"))
    temp_col = temp_column_name()

    def filter_docs(doc_keys: DataFrame) -> DataFrame:
        return (
            with_results(docs, doc_keys, lambda result: {temp_col: result})
            .filter(f"{temp_col} IS NOT NULL")
            .drop(temp_col)
        )

    # Only documents with several rows need a second shuffle to deduplicate them.
    row = F.struct("*")
    duplicates = filter_docs(first_docs.filter("copies > 1")).select(
        *key_columns(), row.alias("row")
    )
    deduplicated = (
        duplicates.groupBy(*KEY)
        .agg(*named_columns(row="min_by(row, to_json(row))"))
        .select("row.*")
    )
    return filter_docs(first_docs.filter("copies = 1")).union(deduplicated)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return edges `a`, `b` between distinct fingerprints.

    The edges give the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < 64 or cell_size < 2**max_distance:
        raise ValueError(
            "max_distance must lie between 0 and 63, and cell_size be 2 ** max_distance or more"
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "cell"):
            yield _search_cells(
                batch["cell"].to_numpy(), batch["fingerprint"].to_numpy(), max_distance
            )

    cells = _assign_bounded_cells(fingerprints, max_distance + 1, cell_size)
    return map_batches(
        cells.repartition("cell").sortWithinPartitions("cell"),
        search_partition,
        EDGE_SCHEMA,
    )


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    def add_fingerprints(block: pa.RecordBatch) -> Iterator[Columns]:
        texts = block["text"].to_pylist()
        yield batch_to_columns(block) | {
            "fingerprint": [fingerprint(text, shingle_words) for text in texts]
        }

    texts = docs.select(
        *key_columns(),
        *named_columns(doc_id="bigint(doc_id)"),
        to_utf8_bytes("text").alias("text"),
    )
    hashed = map_texts(
        texts, add_fingerprints, f"{KEY_SCHEMA}, doc_id long, fingerprint long"
    )
    hashed = store(
        hashed.groupBy(*hashed.columns).agg(*named_columns(copies="count(*)"))
    )
    edges = store(
        find_near_duplicate_edges(
            hashed.select("fingerprint").distinct(), max_distance, cell_size
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = skew_safe_join(hashed, components, ["fingerprint"], "left")
    labelled = store(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    summaries = labelled.groupBy("component").agg(
        *named_columns(
            component_id="min(doc_id)",
            component_size="count(*)",
            earliest="min(struct(doc, variant))",
        )
    )
    return skew_safe_join(labelled, summaries, ["component"]).selectExpr(
        "*", "struct(doc, variant) = earliest AS is_first"
    )


def _assign_bounded_cells(
    fingerprints: DataFrame, num_bands: int, cell_size: int
) -> DataFrame:
    """Assign each `fingerprint` to cells of at most `cell_size`, so every near-duplicate pair shares a `cell`.

    A cell holds the fingerprints that are equal under a bit mask. The loop terminates because masks
    only gain bits, and a cell with f unmasked bits has at most 2 ** f distinct fingerprints.
    """
    pending, masks, assignments = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        map_entries = (
            f"{mask}L, array({', '.join(f'{extended}L' for extended in _extend_mask(mask, num_bands))})"
            for mask in masks
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(map({', '.join(map_entries)})[mask]) AS mask"
        )
        bucketed = bucketed.distinct().withColumn(
            "cell", F.expr("xxhash64(mask, fingerprint & mask)")
        )
        oversized_cells = store(
            bucketed.groupBy("cell", "mask").count().filter(f"count > {cell_size}")
        )
        joined = skew_safe_join(bucketed, oversized_cells, ["cell", "mask"], "left")
        assignments.append(joined.filter("count IS NULL").select("cell", "fingerprint"))
        masks = [
            row.mask for row in oversized_cells.select("mask").distinct().collect()
        ]
        if masks:
            pending = store(
                joined.filter("count IS NOT NULL").select("fingerprint", "mask")
            )
    return reduce(DataFrame.union, assignments)


def _extend_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unset bits of a signed 64-bit mask into `num_bands` bands and return one extended mask per band."""
    unset_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if not mask & bit
    ]
    return [mask | sum(unset_bits[band::num_bands]) for band in range(num_bands)]


def _search_cells(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    """Scan each cell by distance to the first pivot, prune pairs with the other pivots, and verify the rest."""
    pivot_distances = np.bitwise_count(
        fingerprints.view(np.uint64) ^ PIVOTS[:, None]
    ).astype(np.int8)
    order = np.lexsort((pivot_distances[0], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    pivot_distances = pivot_distances.take(order, axis=1)
    union_find = UnionFind(fingerprints)
    left = np.arange(len(cells))
    for offset in count(1):
        left = left[left + offset < len(cells)]
        right = left + offset
        in_range = (cells[right] == cells[left]) & (
            pivot_distances[0, right] - pivot_distances[0, left] <= max_distance
        )
        left = candidates = left[in_range]
        if not len(left):
            return union_find.edges()
        for distances in pivot_distances[1:]:
            candidates = candidates[
                np.abs(distances[candidates + offset] - distances[candidates])
                <= max_distance
            ]
        hamming_distances = np.bitwise_count(
            (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                np.uint64
            )
        )
        matches = candidates[hamming_distances <= max_distance]
        union_find.link(matches, matches + offset)
