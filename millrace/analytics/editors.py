"""Reports on editor activity across wikis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import safe_abs, named_columns, total
from millrace.operators.dedup import deduplicate_events
from millrace.operators.joins import skew_safe_join
from millrace.operators.ordered import with_trailing_sums
from millrace.operators.ranking import top_n
from millrace.session import checkpoint

IS_HUMAN = "(NOT is_bot AND user IS NOT NULL)"


def rank_daily_editors(events: DataFrame, limit: int = 20) -> DataFrame:
    """Rank each day's most active bots and humans separately, with each user's share of the group's events."""
    group_keys = ["event_day", "is_bot"]
    activity = checkpoint(
        deduplicate_events(
            events, "event_time", "wiki", "user", "is_bot", "bytes_changed"
        )
        .filter("user IS NOT NULL")
        .groupBy(*named_columns(event_day=times.day("event_time")), "is_bot", "user")
        .agg(
            *named_columns(
                events="count(*)",
                wikis="count(DISTINCT wiki)",
                abs_bytes_changed=total(safe_abs("bytes_changed")),
            )
        )
    )
    totals = activity.groupBy(*group_keys).agg(*named_columns(all_events="sum(events)"))
    top_editors = top_n(activity, ["events DESC", "user"], limit, per=group_keys).join(
        totals, group_keys
    )
    return top_editors.selectExpr(
        *group_keys,
        "place",
        "user",
        "events",
        "wikis",
        "abs_bytes_changed",
        "events / all_events AS event_share",
    )


def detect_unflagged_bursts(
    events: DataFrame, seconds: int = 60, min_burst: int = 10
) -> DataFrame:
    """Find users not flagged as bots who generate at least `min_burst` events within `seconds`."""
    counts_per_timestamp = (
        deduplicate_events(events, "event_time", "user", "is_bot")
        .filter(IS_HUMAN)
        .groupBy("user", "event_time")
        .agg(*named_columns(at_once="count(*)"))
    )
    return (
        with_trailing_sums(
            counts_per_timestamp,
            ["user"],
            "event_time",
            seconds,
            closed=False,
            burst="at_once",
        )
        .groupBy("user")
        .agg(
            *named_columns(
                peak_burst="max(burst)",
                peak_at="min(struct(-burst, event_time)).event_time",
                burst_events=f"sum(if(burst >= {min_burst}, at_once, 0))",
                events="sum(at_once)",
            )
        )
        .filter(f"peak_burst >= {min_burst}")
    )


def compute_editor_overlap(events: DataFrame, min_shared: int = 2) -> DataFrame:
    """Compute the shared human editor count and Jaccard index for each pair of wikis.

    Users with the same set of wikis are pre-aggregated before pairs are generated, so the pair
    count scales with the number of wikis and distinct sets rather than with users or events.
    """
    wiki_sets = checkpoint(
        events.filter(IS_HUMAN)
        .groupBy("user")
        .agg(*named_columns(wikis="sort_array(collect_set(wiki))"))
        .groupBy("wikis")
        .agg(*named_columns(users="count(*)"))
    )
    exploded_wikis = wiki_sets.selectExpr(
        "users", "wikis", "posexplode(wikis) AS (position, wiki)"
    )
    editor_counts = exploded_wikis.groupBy("wiki").agg(
        *named_columns(editors="sum(users)")
    )
    subsequent_wikis = "slice(wikis, position + 2, size(wikis))"
    pairs = (
        exploded_wikis.selectExpr(
            "users", "wiki AS wiki_a", f"explode({subsequent_wikis}) AS wiki_b"
        )
        .groupBy("wiki_a", "wiki_b")
        .agg(*named_columns(shared_editors="sum(users)"))
        .filter(f"shared_editors >= {min_shared}")
    )
    for side in "ab":
        pairs = skew_safe_join(
            pairs,
            editor_counts.toDF(f"wiki_{side}", f"editors_{side}"),
            [f"wiki_{side}"],
        )
    return pairs.selectExpr(
        "wiki_a",
        "wiki_b",
        "shared_editors",
        "editors_a",
        "editors_b",
        "shared_editors / (editors_a + editors_b - shared_editors) AS overlap",
    )
