"""MinHash LSH banding for shingle sets, with exact Jaccard verification of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.functions.columns import named_columns
from millrace.llm.links import EDGE_SCHEMA, UnionFind
from millrace.llm.neighbours import find_rows_with_duplicate_key
from millrace.llm.tasks import (
    Columns,
    map_batches,
    find_run_bounds,
    store,
    rebatch_by_group,
)
from millrace.llm.words import mix64
from millrace.operators.joins import skew_safe_join

TILE_SIZE = 512

_SHINGLES_PER_PRODUCT = 2048


class LshBanding(NamedTuple):
    """A signature of `bands` times `rows` MinHash values. Sets collide if a whole band is equal."""

    bands: int
    rows: int

    @classmethod
    def tune(cls, threshold: float, recall: float, max_hashes: int = 64) -> LshBanding:
        """Return the most selective banding where a pair at `threshold` collides with probability at least `recall`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of band keys per set. The sets are concatenated in `shingles` and start at `offsets`."""
        values = shingles.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        keys = np.empty((len(offsets), self.bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            key = np.full(len(offsets), band << 32, np.uint64)
            for multiplier in band_multipliers:
                key = mix64(key + np.minimum.reduceat(values * multiplier, offsets))
            keys[:, band] = key
        return keys.view(np.int64)


def find_bucket_collisions(bands: DataFrame) -> DataFrame:
    """Given distinct (`bucket`, `item`) rows, return those whose bucket has a `size` above 1.

    Similar items collide in many bands, so buckets with identical members are deduplicated.
    """
    candidates = store(
        find_rows_with_duplicate_key(bands.select("bucket", "item")).drop("piece")
    )
    buckets = (
        candidates.groupBy("bucket")
        .agg(*named_columns(size="count(*)", members="bit_xor(xxhash64(item))"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(*named_columns(bucket="min(bucket)"))
    )
    return store(
        skew_safe_join(candidates, buckets.select("bucket", "size"), ["bucket"])
    )


def find_verified_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges spanning the connected components of same-bucket pairs with Jaccard similarity >= `threshold`.

    `members` is the output of `find_bucket_collisions`, and `shingle_sets` has each item's distinct
    `shingles`. Bucket members are first compared with the bucket's hub, the member with the most
    collisions across all bands. This resolves near-duplicate groups with one comparison per member.
    Members that do not match the hub are compared with all the others, in tiles of two groups of about
    `tile_size`, unless they have too many unshared shingles to reach the threshold.
    """
    degrees = members.groupBy("item").agg(*named_columns(degree="sum(size)"))
    hubs = (
        members.join(degrees, "item")
        .groupBy("bucket")
        .agg(*named_columns(hub="max(struct(degree, item)).item"))
    )
    spokes = store(skew_safe_join(members, hubs, ["bucket"]).filter("item != hub"))
    pairs = spokes.select("item", "hub").distinct().join(shingle_sets, "item")
    hub_comparisons = store(
        pairs.join(
            shingle_sets.selectExpr("item AS hub", "shingles AS hub_shingles"), "hub"
        )
        .selectExpr(
            "item",
            "hub",
            "size(array_intersect(shingles, hub_shingles)) AS common",
            "size(shingles) + size(hub_shingles) AS total",
        )
        .selectExpr(
            "item", "hub", f"common / (total - common) >= {threshold}D AS settled"
        )
    )
    spokes = store(spokes.join(hub_comparisons, ["item", "hub"]))
    unresolved_buckets = (
        spokes.groupBy("bucket")
        .agg(*named_columns(open="count(*) > 1 AND NOT every(settled)"))
        .filter("open")
    )
    candidates = store(
        skew_safe_join(spokes, unresolved_buckets, ["bucket"]).select(
            "bucket", "item", "settled"
        )
    )
    shingle_sets = store(
        _prune_by_jaccard_bound(
            shingle_sets.join(candidates, "item", "semi"), threshold
        )
    )
    tiles = _assign_tiles(
        candidates.join(shingle_sets, "item", "semi"), tile_size
    ).join(shingle_sets, "item")
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    tile_edges = map_batches(
        sorted_tiles, partial(_compare_tiles, threshold=threshold), EDGE_SCHEMA
    )
    return (
        hub_comparisons.filter("settled")
        .selectExpr("item AS a", "hub AS b")
        .union(tile_edges)
    )


def _prune_by_jaccard_bound(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Drop sets whose fraction of shared shingles, an upper bound on Jaccard similarity, is below `threshold`."""
    shingle_counts = (
        shingle_sets.selectExpr("item", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(*named_columns(item="min(item)", holders="count(*)"))
    )
    unshared_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("item")
        .agg(*named_columns(own="count(*)"))
    )
    upper_bound = "(size(shingles) - coalesce(own, 0)) / size(shingles)"
    return (
        shingle_sets.join(unshared_counts, "item", "left")
        .filter(f"{upper_bound} >= {threshold}D")
        .drop("own")
    )


def _assign_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Assign tiles so that each member that did not match the hub shares a `tile` with every other in its bucket.

    Members are hash-partitioned into groups, with the unmatched groups numbered first. A tile is a pair of groups.
    """
    group_counts = members.groupBy("bucket").agg(
        *named_columns(
            loose=f"ceil(count_if(NOT settled) / {tile_size})",
            firm=f"ceil(count_if(settled) / {tile_size})",
        )
    )
    group_id = (
        "if(settled, loose + pmod(xxhash64(item), firm), pmod(xxhash64(item), loose))"
    )
    paired_group_ids = "sequence(0, loose + if(settled, 0, firm) - 1)"
    return (
        skew_safe_join(members, group_counts.filter("loose > 0"), ["bucket"])
        .selectExpr(
            "bucket",
            "item",
            f"{group_id} AS own",
            f"explode({paired_group_ids}) AS other",
        )
        .selectExpr(
            "item", "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile"
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, "tile"):
        union_find = UnionFind(batch["item"].to_numpy())
        shingle_sets = batch["shingles"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(find_run_bounds(batch["tile"].to_numpy())):
            left, right = np.nonzero(
                np.triu(
                    _compute_jaccard_matrix(shingle_sets[start:end]) >= threshold, 1
                )
            )
            union_find.link(start + left, start + right)
        yield union_find.edges()


def _compute_jaccard_matrix(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities from incidence matrix products. The diagonal is not valid."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, shingle_counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts[shingle_ids] > 1
    set_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    chunk_ids, col_idx = np.divmod(
        (np.cumsum(shingle_counts > 1) - 1)[shingle_ids[is_shared]],
        _SHINGLES_PER_PRODUCT,
    )
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros(
            (len(shingle_sets), col_idx[in_chunk].max() + 1), np.float32
        )
        incidence[set_idx[in_chunk], col_idx[in_chunk]] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)
