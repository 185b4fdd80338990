"""Tests that compare generic operators with window functions and brute-force results on skewed data."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from random import Random

import pytest

from millrace.functions import times
from millrace.operators import bloom
from millrace.operators.followups import count_followups
from millrace.operators.graph import connected_components
from millrace.operators.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    GroupSlicer,
    with_row_number,
    with_running_aggregates,
    with_trailing_sums,
)
from millrace.schemas import conform_to_schema
from tests.support import NOON, at, frame, collect_tuples


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame with frequent nulls. One hot key has half the rows, most sharing a timestamp."""
    return spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 997)) AS key",
        "cast(timestamp_micros(if(id % 3 = 0, (id - 9000) * 500000, 123456)) AS timestamp_ntz) AS moment",
        "string(id) AS tiebreak",
        "if(id % 5 < 2, NULL, hash(id)) AS value",
    )


def test_slicer_splits_hot_key_into_small_slices(lopsided):
    sliced_df = GroupSlicer(lopsided, ["key"], ["moment", "tiebreak"]).apply(lopsided)
    slice_sizes = collect_tuples(
        sliced_df.groupBy("key", SLICE_COLUMN).count(), "count"
    )
    assert slice_sizes[-1][0] < lopsided.count() / 10


def test_running_aggregates_match_window_functions(lopsided):
    functions = ("sum", "min", "max")
    actual_df = with_running_aggregates(
        lopsided,
        ["key"],
        ["moment", "tiebreak"],
        before={
            f"{function}_before": RunningAggregate(function, "value")
            for function in functions
        },
        after={
            f"{function}_after": RunningAggregate(function, "value")
            for function in functions
        },
    )
    window_exprs = [
        f"""coalesce({function}(value) OVER (PARTITION BY key ORDER BY moment {direction}, tiebreak {direction}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), {0 if function == "sum" else "NULL"})"""
        for direction in ("ASC", "DESC")
        for function in functions
    ]
    assert collect_tuples(actual_df) == collect_tuples(lopsided, "*", *window_exprs)


def test_global_row_numbers_follow_sort_order(lopsided):
    numbered_rows = collect_tuples(
        with_row_number(lopsided, [], ["tiebreak"], "number"), "tiebreak", "number"
    )
    assert [row_number for _, row_number in numbered_rows] == list(range(1, 20_001))


@pytest.mark.parametrize("closed", [True, False])
def test_trailing_sums_match_range_window(lopsided, closed):
    counts_df = lopsided.groupBy("key", "moment").count()
    actual_df = with_trailing_sums(
        counts_df, ["key"], "moment", 60, closed=closed, recent="count"
    )
    lookback_micros = 60_000_000 if closed else 59_999_999
    window_expr = f"sum(count) OVER (PARTITION BY key ORDER BY {times.micros('moment')} RANGE {lookback_micros} PRECEDING)"
    assert collect_tuples(actual_df) == collect_tuples(counts_df, "*", window_expr)


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain_df = spark.range(1500).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(2000, 5000).selectExpr("id AS a", "5000L AS b")
    by_component = connected_components(chain_df.union(star_df)).groupBy("component")
    actual_df = by_component.agg({"node": "min", "*": "count"})
    assert collect_tuples(actual_df, "`min(node)`", "`count(1)`") == [
        (0, 1501),
        (2000, 3001),
    ]


@pytest.mark.parametrize(
    "creation_count", [600, 2200, 20_000], ids=["joined", "mixed", "swept"]
)
def test_followup_counts_match_brute_force(spark, creation_count):
    rng = Random(3)
    page = {"wiki": "enwiki", "title": "Weir"}
    edits = [
        (f"e{rng.randrange(120)}", rng.choice("aab"), rng.randrange(900))
        for _ in range(600)
    ]
    creations = sorted(
        {(rng.choice("abc"), rng.randrange(-20, 920)) for _ in range(creation_count)}
    )

    expected = []
    for creator, creation_time in creations:
        followups = [
            (event_id, time)
            for event_id, user, time in edits
            if user != creator and 0 <= time - creation_time <= 10
        ]
        first_followup_at = min((at(time) for _, time in followups), default=None)
        expected.append(
            (
                creator,
                at(creation_time),
                len({event_id for event_id, _ in followups}),
                first_followup_at,
            )
        )

    actual_df = count_followups(
        frame(
            spark,
            "wiki string, title string, creator string, created_at timestamp_ntz",
            (
                page | {"creator": user, "created_at": at(time)}
                for user, time in creations
            ),
        ),
        frame(
            spark,
            "landed_events",
            (
                page | {"event_id": event_id, "user": user, "event_time": at(time)}
                for event_id, user, time in edits
            ),
        ),
        seconds=10,
    )
    assert collect_tuples(actual_df.drop("wiki", "title")) == expected


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(100_000).selectExpr(
        "id < 50000 AS known", "string(id) AS value"
    )
    bloom_filter = bloom.build(values_df.filter("known"), "value", capacity=50_000)
    probed_df = bloom.probe(values_df, "value", bloom_filter, "flag")
    positive_counts = dict(
        collect_tuples(probed_df.filter("flag").groupBy("known").count())
    )
    assert positive_counts[True] == 50_000
    assert positive_counts[False] < 250


def test_windows_are_epoch_aligned_including_before_1970(spark):
    def get_window_start(timestamp, window_seconds):
        return spark.sql(
            f"SELECT {times.floor(times.literal(timestamp), window_seconds)}"
        ).first()[0]

    assert get_window_start(at(59.999999), 60) == NOON
    assert get_window_start(at(60), 60) == at(60)
    assert get_window_start(datetime(1969, 12, 31, 23, 59, 59, 500), 7) == datetime(
        1969, 12, 31, 23, 59, 53
    )
    assert get_window_start(NOON.replace(tzinfo=timezone(timedelta(hours=2))), 1) == at(
        -7200
    )
    with pytest.raises(ValueError, match="at least one second"):
        times.floor("event_time", 0)


def test_conform_to_schema_reorders_adds_and_drops_columns(spark):
    conformed_df = conform_to_schema(
        spark.sql("SELECT 1 AS extra, 2 AS size"), {"user": "string", "size": "bigint"}
    )
    assert (conformed_df.dtypes, collect_tuples(conformed_df)) == (
        [("user", "string"), ("size", "bigint")],
        [(None, 2)],
    )
