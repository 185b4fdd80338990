"""Recent-activity dashboards. Reports look back from `as_of`, which defaults to the latest data.

Partial aggregates are filtered by window, never by partition: late-arriving data is stored in
later hourly partitions, and future-dated windows in earlier ones.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.analytics.pages import IS_PAGE_CHANGE
from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators.ordered import with_trailing_sums
from millrace.operators.ranking import resolve_as_of, top_n


def filter_trailing_minutes(
    partials: DataFrame, minutes: int, as_of: datetime | None = None
) -> DataFrame:
    """Return partial aggregates whose window starts after `as_of` minus `minutes`, with no upper bound."""
    as_of_expr = resolve_as_of(partials, "processed_at", as_of)
    return partials.filter(
        f"window_start > {times.shift(as_of_expr, -minutes * times.MINUTE)}"
    )


def busiest_wikis(
    partials: DataFrame,
    as_of: datetime | None = None,
    minutes: int = 15,
    limit: int = 10,
) -> DataFrame:
    """Return the top wikis by recent event count. Also accepts the rollup as input if `as_of` is set."""
    per_wiki = (
        filter_trailing_minutes(partials, minutes, as_of)
        .groupBy("wiki")
        .agg(*named_columns(events="sum(event_count)"))
    )
    return per_wiki.orderBy(F.desc("events"), "wiki").limit(limit)


def get_wiki_timeseries(partials: DataFrame, wiki: str, limit: int = 60) -> DataFrame:
    """Return event, edit and bot counts for a wiki's latest active windows."""
    sum_exprs = {
        name: f"sum({name})" for name in ("event_count", "edit_count", "bot_count")
    }
    series = (
        partials.filter(F.col("wiki") == wiki)
        .groupBy("window_start")
        .agg(*named_columns(**sum_exprs))
    )
    return series.orderBy(F.desc("window_start")).limit(limit)


def bot_share(
    partials: DataFrame, as_of: datetime | None = None, minutes: int = 60
) -> DataFrame:
    """Count recent bot and human events. The bot share uses integer arithmetic for exact half-up rounding."""
    totals = filter_trailing_minutes(partials, minutes, as_of).agg(
        *named_columns(bots="sum(bot_count)", events="sum(event_count)")
    )
    thousandths = "(2000BD * bots + events) div nullif(2BD * events, 0)"
    return totals.select(
        *named_columns(
            bot_events="bots",
            human_events="events - bots",
            bot_share=f"({thousandths}) / 1000",
        )
    )


def build_wiki_overview(
    events: DataFrame, rollup: DataFrame, as_of: datetime | None, limit: int = 10
) -> DataFrame:
    """Summarize each wiki's ingested rows and 15-minute and 1-hour traffic, ranking the busiest in `place`."""
    as_of_expr = times.literal(as_of)
    is_recent = f"window_start > {times.shift(as_of_expr, -15 * times.MINUTE)}"
    last_hour = rollup.filter(
        f"window_start > {times.shift(as_of_expr, -times.HOUR)}"
    ).groupBy("wiki")
    traffic = last_hour.agg(
        *named_columns(recent_events=f"sum(if({is_recent}, event_count, 0))"),
        *named_columns(
            hour_events="sum(event_count)", hour_bot_events="sum(bot_count)"
        ),
    )
    ranks = top_n(
        traffic.filter("recent_events > 0"), ["recent_events DESC", "wiki"], limit
    ).select("wiki", "place")
    row_counts = events.groupBy("wiki").agg(
        *named_columns(as_of=as_of_expr, event_rows="count(*)")
    )
    return (
        row_counts.join(traffic, "wiki", "left").fillna(0).join(ranks, "wiki", "left")
    )


def get_largest_changes(
    events: DataFrame, as_of: datetime | None = None, limit: int = 20
) -> DataFrame:
    """Return the largest changes by absolute size ingested on the `as_of` date. Null sizes sort last."""
    output_columns = ["event_time", "wiki", "title", "user", "bytes_changed"]
    negative_size = F.expr("if(bytes_changed > 0, -bytes_changed, bytes_changed)")
    return (
        events.filter(f"dt = {times.day(resolve_as_of(events, 'ingested_at', as_of))}")
        .orderBy(
            negative_size.asc_nulls_last(), "event_id", "ingested_at", *output_columns
        )
        .limit(limit)
        .select(*output_columns)
    )


def find_trending_pages(
    events: DataFrame, as_of: datetime | None = None, limit: int = 50
) -> DataFrame:
    """Return the pages with the largest hour-over-hour increase in distinct human edits at `as_of`."""
    as_of_expr = resolve_as_of(events, "ingested_at", as_of)
    recent_start = times.shift(as_of_expr, -times.HOUR)
    prior_start = times.shift(as_of_expr, -2 * times.HOUR)
    trending = (
        events.filter(
            f"NOT is_bot AND {IS_PAGE_CHANGE} AND event_time > {prior_start} AND event_time <= {as_of_expr}"
        )
        .select(
            "wiki",
            "title",
            "event_id",
            *named_columns(recent=f"event_time > {recent_start}"),
        )
        .distinct()
        .groupBy("wiki", "title")
        .agg(
            *named_columns(
                recent_edits="count_if(recent)", earlier_edits="count_if(NOT recent)"
            )
        )
        .selectExpr("*", "recent_edits - earlier_edits AS rise")
        .filter("rise > 0")
    )
    return top_n(trending, ["rise DESC", "wiki", "title"], limit).select(
        "place", *trending.columns
    )


def build_dense_timeseries(
    partials: DataFrame,
    as_of: datetime | None = None,
    minutes: int = 60,
    smoothing: int = 15,
) -> DataFrame:
    """Build a zero-filled series of the last `minutes` per wiki, with a `smoothing`-minute moving average."""
    end_minute = times.slot(
        resolve_as_of(partials, "processed_at", as_of), times.MINUTE
    )
    lookback_start = f"{end_minute} - {minutes + smoothing - 2}"
    observed_counts = partials.filter(
        f"window_start >= {times.slot_start(lookback_start, times.MINUTE)}"
        f" AND window_start < {times.slot_start(f'{end_minute} + 1', times.MINUTE)}"
    ).select(
        "wiki",
        *named_columns(minute=times.slot("window_start", times.MINUTE)),
        "event_count",
        "edit_count",
    )
    time_spine = (
        partials.select("wiki")
        .distinct()
        .selectExpr(
            "wiki", f"explode(sequence({lookback_start}, {end_minute}))", "0L", "0L"
        )
    )
    moving_average = f"""sum(event_count)
        OVER (PARTITION BY wiki ORDER BY minute ROWS {smoothing - 1} PRECEDING) / {smoothing}"""
    return (
        observed_counts.union(time_spine)
        .groupBy("wiki", "minute")
        .agg(
            *named_columns(event_count="sum(event_count)", edit_count="sum(edit_count)")
        )
        .select(
            "*",
            *named_columns(
                window_start=times.slot_start("minute", times.MINUTE),
                moving_average=moving_average,
            ),
        )
        .filter(f"minute > {end_minute} - {minutes}")
        .select("wiki", "window_start", "event_count", "edit_count", "moving_average")
    )


def detect_activity_spikes(
    partials: DataFrame, factor: int = 5, min_events: int = 10
) -> DataFrame:
    """Find minutes where a wiki's event count exceeds `factor` times its per-minute average in the prior hour."""
    series = partials.groupBy("wiki", "window_start").agg(
        *named_columns(event_count="sum(event_count)", bot_count="sum(bot_count)")
    )
    return (
        with_trailing_sums(
            series,
            ["wiki"],
            "window_start",
            times.HOUR,
            closed=True,
            with_own="event_count",
        )
        .selectExpr(*series.columns, "with_own - event_count AS prior_events")
        .filter(
            f"event_count >= {min_events} AND 60 * event_count > {factor} * prior_events"
        )
        .selectExpr("*", "try_divide(60 * event_count, prior_events) AS spike_ratio")
    )
