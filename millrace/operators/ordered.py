"""Skew-tolerant ordered computations over groups of any size.

A window function processes each group in a single task, and one page, user or connection can
account for a large share of the feed. These operators split large groups into slices first, then
combine each row's result within its slice with the contributions from the other slices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.functions import times
from millrace.functions.columns import floor_div, named_columns, struct
from millrace.session import checkpoint

SLICE_COLUMN = "_slice"

# The number of split points bounds the size of everything this module collects or broadcasts.
MAX_SPLIT_POINTS = 16384
_SPLIT_POINTS_PER_PARTITION = 8

# Downsample rows by this factor to keep split point selection cheap.
_DOWNSAMPLE_FACTOR = 64

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Trailing sums are computed in time buckets of this many window lengths.
_WINDOWS_PER_BUCKET = 10


class RunningAggregate(NamedTuple):
    """An aggregate of a SQL expression over the rows preceding or following the current row."""

    function: Literal["sum", "min", "max"]
    value: str

    def of(self, value: str) -> str:
        return f"{self.function}({value})"

    def combine(self, left: str, right: str) -> str:
        if self.function == "sum":
            return f"coalesce({left}, 0) + coalesce({right}, 0)"
        return f"{'least' if self.function == 'min' else 'greatest'}({left}, {right})"


class GroupSlicer:
    """Range-partitions the large groups of a DataFrame into slices of consecutive rows.

    Split points are a bounded, hash-based sample of rows, so a group's slice count is proportional
    to its size. They are sampled once, so a recomputed task gets the same slices.
    Each split point is the inclusive upper bound of its slice and satisfies `split_condition`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        split_condition: str = "true",
    ) -> None:
        self._group = f"xxhash64({', '.join(keys) or 0})"
        self._position = struct([*keys, *order])
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = min(
            _SPLIT_POINTS_PER_PARTITION * num_partitions, MAX_SPLIT_POINTS
        )

        row_hash = f"xxhash64({self._position})"
        sampled_df = (
            rows.filter(
                f"({split_condition}) AND pmod({row_hash}, {_DOWNSAMPLE_FACTOR}) = 0"
            )
            .groupBy(
                *named_columns(
                    lot=f"pmod({row_hash} div {_DOWNSAMPLE_FACTOR}, {num_buckets})"
                )
            )
            .agg(*named_columns(cut=f"min_by({self._position}, {row_hash})"))
            .select("cut.*")
        )
        self._cut_type = sampled_df.schema
        position_json = F.to_json(F.expr(self._position), _LOSSLESS_JSON_OPTIONS).alias(
            "text"
        )
        split_points = sampled_df.select(
            *named_columns(group=self._group), position_json
        ).collect()
        # A group sampled only once is roughly the size of one slice, so it needs no splitting.
        self._large = {
            group
            for group, count in Counter(point.group for point in split_points).items()
            if count > 1
        }
        self._cuts = [
            point.text for point in split_points if point.group in self._large
        ]

    @property
    def cuts_any(self) -> bool:
        return bool(self._cuts)

    @property
    def is_cut(self) -> str:
        """SQL predicate that is true when the row's group is split into slices."""
        return f"{self._group} IN ({', '.join(f'{group}L' for group in self._large)})"

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`: a slice index that follows the sort order, or null for unsplit groups."""
        if not self.cuts_any:
            return rows.selectExpr("*", f"int(NULL) AS {SLICE_COLUMN}")
        # Use a single literal; a join would copy the split points into every row.
        split_points_json = F.lit(f"[{','.join(self._cuts)}]")
        split_points = F.sort_array(
            F.from_json(
                split_points_json, ArrayType(self._cut_type), _LOSSLESS_JSON_OPTIONS
            )
        )
        strides = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self._cuts).bit_length()))
        )
        binary_search = f"""aggregate(array({strides}), 0, (passed, stride) ->
            if(get(_cuts, passed + stride - 1) < {self._position}, passed + stride, passed))"""
        return rows.withColumn("_cuts", split_points).selectExpr(
            "* EXCEPT (_cuts)",
            f"if({self.is_cut}, {binary_search}, NULL) AS {SLICE_COLUMN}",
        )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the rows strictly before and strictly after each row in its group.

    For an empty frame, a sum is 0 and a minimum or maximum is null. To get the previous row, take
    the maximum of a struct that starts with `order`. With no keys, all rows form one group.
    Aggregates are computed within each slice, then combined with the totals of the preceding or
    following slices.
    """
    before, after = before or {}, after or {}

    def build_over_clause(
        name: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        direction = "ASC" if name in before else "DESC"
        return f"""OVER (PARTITION BY {", ".join(partition_by) or "NULL"}
            ORDER BY {", ".join(f"{column} {direction}" for column in order_by)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    slice_keys = [*keys, SLICE_COLUMN]
    totals = {}
    cross_slice = {}
    within_slice = {}
    combined = {}
    for name, aggregate in {**before, **after}.items():
        totals[name] = aggregate.of(aggregate.value)
        cross_slice[f"_outside_{name}"] = (
            f"{aggregate.of(name)} {build_over_clause(name, keys, [SLICE_COLUMN])}"
        )
        within_slice[f"_inside_{name}"] = (
            f"{totals[name]} {build_over_clause(name, slice_keys, order)}"
        )
        combined[name] = aggregate.combine(f"_outside_{name}", f"_inside_{name}")

    rows = checkpoint(rows)
    slicer = GroupSlicer(rows, keys, order)
    sliced_df = slicer.apply(rows)
    windowed_df = sliced_df.select("*", *named_columns(**within_slice))
    if slicer.cuts_any:
        # Safe to broadcast: at most two rows per split point, regardless of the input size.
        totals_df = (
            sliced_df.filter(slicer.is_cut)
            .groupBy(*slice_keys)
            .agg(*named_columns(**totals))
        )
        windowed_df = windowed_df.join(
            F.broadcast(totals_df.select(*slice_keys, *named_columns(**cross_slice))),
            slice_keys,
            "left",
        )
    else:
        windowed_df = windowed_df.select(
            "*", *named_columns(**dict.fromkeys(cross_slice, "NULL"))
        )
    return windowed_df.select(*rows.columns, *named_columns(**combined))


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group."""
    counted_df = with_running_aggregates(
        rows, keys, order, before={name: RunningAggregate("sum", "1")}
    )
    return counted_df.withColumn(name, F.expr(f"{name} + 1"))


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of the preceding row's `order` and `values`, null for a group's first row."""
    return with_running_aggregates(
        rows,
        keys,
        order,
        before={"previous": RunningAggregate("max", struct([*order, *values]))},
    )


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    seconds: int,
    *,
    closed: bool,
    **values: str,
) -> DataFrame:
    """Add per-group rolling sums of `values` over the `seconds` up to and including each row's time.

    `closed` makes the window's lower bound inclusive. Rows are partitioned into time buckets, and
    rows near the end of a bucket are replicated into the next. Pass one row per key and timestamp
    so that bucket size does not depend on traffic.
    """
    window_micros = seconds * times.MICROS_PER_SECOND + int(closed)
    bucket_micros = _WINDOWS_PER_BUCKET * window_micros
    row_bucket = floor_div("_at", bucket_micros)
    last_bucket = floor_div(f"_at + {window_micros}", bucket_micros)
    window_spec = f"PARTITION BY {', '.join([*keys, '_stretch'])} ORDER BY _at"
    sums = {
        name: f"""sum({value}) OVER ({window_spec}) - coalesce(sum({value})
            OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {window_micros} PRECEDING), 0)"""
        for name, value in values.items()
    }
    return (
        rows.selectExpr("*", f"{times.micros(time_column)} AS _at")
        .selectExpr("*", f"explode(sequence({row_bucket}, {last_bucket})) AS _stretch")
        .select("*", *named_columns(**sums))
        .filter(f"_stretch = {row_bucket}")
        .drop("_at", "_stretch")
    )
