"""Joins on potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup table with one row per key.

    Adaptive query execution broadcasts `lookup` if it is small at runtime, and otherwise splits the
    skewed partitions of `df`. Splitting requires both sides to come directly from a shuffle, which
    an aggregation on the same keys would prevent, hence the rebalance hint.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)
