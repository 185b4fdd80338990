"""Approximate distinct counts, quantiles and heavy hitters computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.analytics.health import LAG_LIMIT_MS, LAG_MS
from millrace.functions import times
from millrace.functions.columns import safe_abs, named_columns
from millrace.schemas import LANDING_HOUR

AUDIENCE_SCHEMA = {
    "wiki": "string",
    "event_rows": "bigint",
    "editors": "binary",
    "pages": "binary",
} | LANDING_HOUR

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000

# Frequent-item sketches are merged in this many groups first, so no task receives them all.
_MERGE_GROUPS = 1024


def build_hourly_audience_sketches(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of users and titles per ingestion hour and wiki."""

    def build_sketch_expr(column: str) -> str:
        # Hash the input because the sketch ignores empty strings, which are valid values here.
        return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_BITS})"

    return events.groupBy(*LANDING_HOUR, "wiki").agg(
        *named_columns(
            event_rows="count(*)",
            editors=build_sketch_expr("user"),
            pages=build_sketch_expr("title"),
        )
    )


def audience(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and pages per wiki and day, plus all-time rows with a null `dt`."""
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("editors", "pages")
    }
    return hourly_sketches.groupingSets([["wiki", "dt"], ["wiki"]], "wiki", "dt").agg(
        *named_columns(event_rows="sum(event_rows)", **estimate_exprs)
    )


def compute_change_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of absolute change size per wiki, separately for bots and humans."""
    group_keys = ["wiki", "is_bot"]
    quantile_exprs = _percentile_exprs("size", [50, 90, 99], "bytes")
    sizes = events.filter("bytes_changed IS NOT NULL").select(
        "*", *named_columns(size=safe_abs("bytes_changed"))
    )
    estimates = sizes.groupBy(*group_keys).agg(
        *named_columns(changes="count(*)", **quantile_exprs, max_bytes="max(size)")
    )
    # The sketch stores doubles, which lose precision above 2^53. Map those estimates back to observed sizes.
    large_changes = sizes.filter(
        f"bytes_changed >= {2**53} OR bytes_changed <= {-(2**53)}"
    ).join(estimates, group_keys)
    observed_exprs = {
        f"real_{name}": f"min(if(double(size) = double({name}), size, NULL))"
        for name in quantile_exprs
    }
    with_observed = estimates.join(
        large_changes.groupBy(*group_keys).agg(*named_columns(**observed_exprs)),
        group_keys,
        "left",
    )
    corrected_exprs = {
        name: f"coalesce(real_{name}, {name})" for name in quantile_exprs
    }
    return with_observed.select(
        *group_keys, "changes", *named_columns(**corrected_exprs), "max_bytes"
    )


def compute_lag_percentiles(runs: DataFrame, limit_ms: int = LAG_LIMIT_MS) -> DataFrame:
    """Estimate hourly lag percentiles per consumer, with an exact count of runs whose lag exceeds `limit_ms`."""
    return (
        runs.filter("newest_arrival_ts IS NOT NULL")
        .select(
            "run_id",
            "consumer",
            *named_columns(
                hour_start=times.floor("processed_at", times.HOUR), lag=LAG_MS
            ),
        )
        .distinct()
        .groupBy("consumer", "hour_start")
        .agg(
            *named_columns(runs="count(*)", slow_runs=f"count_if(lag > {limit_ms})"),
            *named_columns(**_percentile_exprs("lag", [50, 95, 99], "ms")),
        )
    )


def find_heavy_hitter_pages(
    events: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find pages that account for at least 1 / `inverse_support` of the rows, using a frequent-items sketch.

    The sketch never underestimates, so there are no false negatives. It is sized to keep
    overestimation below a quarter of the threshold.
    """
    max_items_tracked = 12 * inverse_support
    page_key_json = "to_json(struct(wiki, title))"
    return (
        events.filter("title IS NOT NULL")
        .selectExpr(
            "wiki", "title", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *named_columns(
                sketch=f"approx_top_k_accumulate({page_key_json}, {max_items_tracked})",
                total_rows="count(*)",
            )
        )
        # Group by a constant: without a key, Spark's combine function fails on tasks that receive no sketch.
        .groupBy(*named_columns(everything="true"))
        .agg(
            *named_columns(
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
                total_rows="sum(total_rows)",
            )
        )
        .selectExpr(
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))",
        )
        .filter(f"count * {inverse_support} >= total_rows")
        .selectExpr(
            "json_tuple(item, 'wiki', 'title') AS (wiki, title)",
            "count AS estimated_rows",
            "total_rows",
        )
    )


def _percentile_exprs(
    column: str, percentiles: Sequence[int], unit: str
) -> dict[str, str]:
    """Build named percentile expressions that share one sketch, so the results are monotonic."""
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    percentiles_expr = (
        f"approx_percentile({column}, array({fractions}), {_QUANTILE_ACCURACY})"
    )
    return {
        f"p{percentile}_{unit}": f"{percentiles_expr}[{index}]"
        for index, percentile in enumerate(percentiles)
    }
