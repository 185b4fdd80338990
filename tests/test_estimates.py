"""Tests that approximate jobs stay within their error bounds relative to exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

from millrace.analytics import sketches
from millrace.plans import estimates
from tests import model
from tests.support import collect_dicts, frame, landed, collect_tuples


def assert_quantiles(quantile_estimates, sorted_values):
    for quantile, estimate in quantile_estimates.items():
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.005 * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )
    assert list(quantile_estimates.values()) == sorted(quantile_estimates.values())


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {
        (row["wiki"], row["title"]): row["estimated_rows"] for row in heavy_hitters
    }
    assert all(row["total_rows"] == total for row in heavy_hitters)
    assert {
        page for page, count in exact_counts.items() if count >= total / 1000
    } <= set(estimated_counts)
    for page, estimate in estimated_counts.items():
        assert exact_counts[page] >= total / 2000
        assert abs(estimate - exact_counts[page]) <= total / 2000


def test_distinct_counts_are_within_tolerance_after_rerun(
    spark, data_dir, duck, tmp_path
):
    expected = duck.sql(
        """SELECT wiki, dt, count(*), count(DISTINCT "user"), count(DISTINCT title)
        FROM landed_events GROUP BY GROUPING SETS ((wiki, dt), (wiki))"""
    ).fetchall()
    estimates.approx_distinct_editors(spark, data_dir, str(tmp_path))
    rerun_df = estimates.approx_distinct_editors(spark, data_dir, str(tmp_path))
    actual = {row[:2]: row[2:] for row in collect_tuples(rerun_df)}
    assert len(actual) == len(expected)
    for wiki, dt, row_count, *distinct_counts in expected:
        assert actual[wiki, dt][0] == row_count
        for estimate, count in zip(actual[wiki, dt][1:], distinct_counts, strict=True):
            assert abs(estimate - count) <= 0.05 * count


def test_change_quantiles_are_within_rank_tolerance(spark, data_dir, duck):
    groups = duck.sql("""SELECT wiki, is_bot, list_sort(list(abs(bytes_changed)))
        FROM landed_events WHERE bytes_changed IS NOT NULL GROUP BY ALL""").fetchall()
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_change_quantiles(spark, data_dir))
    }
    assert len(actual) == len(groups)
    for wiki, is_bot, sizes in groups:
        change_count, p50, p90, p99, max_size = actual[wiki, is_bot]
        assert (change_count, max_size) == (len(sizes), sizes[-1])
        assert_quantiles({0.5: p50, 0.9: p90, 0.99: p99}, sizes)


def test_lag_percentiles_are_within_rank_tolerance(spark, data_dir, duck):
    groups = duck.sql(
        """SELECT consumer, date_trunc('hour', processed_at),
            list_sort(list(floor((epoch_us(processed_at) - epoch_us(newest_arrival_ts)) / 1000)))
        FROM (SELECT DISTINCT * FROM consumer_runs) WHERE newest_arrival_ts IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_lag_percentiles(spark, data_dir))
    }
    assert len(actual) == len(groups)
    for consumer, hour, lags in groups:
        run_count, slow_run_count, p50, p95, p99 = actual[consumer, hour]
        assert (run_count, slow_run_count) == (
            len(lags),
            sum(lag > 60_000 for lag in lags),
        )
        assert_quantiles({0.5: p50, 0.95: p95, 0.99: p99}, lags)


def test_finds_heavy_hitter_pages(spark, data_dir, duck):
    pages = duck.sql(
        "SELECT wiki, title FROM landed_events WHERE title IS NOT NULL"
    ).fetchall()
    assert_heavy_hitters(
        collect_dicts(estimates.approx_heavy_pages(spark, data_dir)), Counter(pages)
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    title_expr = (
        "if(id % 4 = 0, concat('heavy', int(sqrt(pmod(hash(id), 200000)))), string(id))"
    )
    events_df = spark.range(400_000).selectExpr(
        "'enwiki' AS wiki", f"{title_expr} AS title"
    )
    heavy_hitters = collect_dicts(sketches.find_heavy_hitter_pages(events_df))
    assert heavy_hitters
    assert_heavy_hitters(
        heavy_hitters,
        Counter((row["wiki"], row["title"]) for row in collect_dicts(events_df)),
    )


def test_seen_before_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, duck
):
    landed_ids = {
        event_id
        for (event_id,) in duck.sql("SELECT event_id FROM landed_events").fetchall()
    }
    parsed_lines = [
        model.parse(text)
        for (text,) in duck.sql("SELECT json_line FROM delivery_lines").fetchall()
    ]
    event_ids = [
        line.get("event_id") for line in parsed_lines if isinstance(line, dict)
    ]
    incoming_counts = Counter(
        event_id for event_id in event_ids if isinstance(event_id, str)
    )

    actual = collect_tuples(estimates.approx_seen_before(spark, data_dir))
    flagged_ids = {event_id for event_id, _, maybe_landed in actual if maybe_landed}
    assert {event_id: count for event_id, count, _ in actual} == incoming_counts
    assert flagged_ids >= landed_ids & set(incoming_counts)
    assert (
        len(flagged_ids - landed_ids)
        <= 0.01 * len(set(incoming_counts) - landed_ids) + 5
    )


def test_change_quantiles_preserve_large_integer_precision(spark):
    size = 2**62 - 3
    events_df = frame(spark, "landed_events", [landed("a", bytes_changed=-size)])
    assert collect_tuples(sketches.compute_change_quantiles(events_df)) == [
        ("enwiki", False, 1, size, size, size, size)
    ]
