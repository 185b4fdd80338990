"""Latest-timestamp and top-N helpers. A sort key is a column name with an optional `DESC` suffix."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import times


def latest(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum timestamp in `column`, or None if there is none."""
    return df.selectExpr(f"max({column})").first()[0]


def resolve_as_of(df: DataFrame, column: str, as_of: datetime | None) -> str:
    """Return `as_of` as a SQL literal, defaulting to the maximum of `column`.

    Filters on a literal are pushed down to the scan, where they prune partitions and row groups.
    """
    return times.literal(as_of or latest(df, column))


def top_n(
    df: DataFrame, order: Sequence[str], limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows overall or per group, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle (per group, for limits up to 1,000), so each
    task emits at most `limit` rows per group regardless of the group's size.
    """
    sort_keys = [
        F.desc(key.removesuffix(" DESC")) if key.endswith(" DESC") else F.asc(key)
        for key in order
    ]
    if not per:
        df = df.orderBy(*sort_keys).limit(limit)
    return (
        df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*per).orderBy(*sort_keys))
        )
        .filter(f"place <= {limit}")
        .selectExpr("* EXCEPT (place)", "bigint(place) AS place")
    )
