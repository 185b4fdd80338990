"""Reports on page edit history. Pages are keyed by wiki and title."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import named_columns, total
from millrace.operators.dedup import deduplicate_events
from millrace.operators.ordered import with_previous_row
from millrace.operators.ranking import top_n

PAGE_KEY = ["wiki", "title"]
HISTORY_ORDER = ["event_time", "event_id"]

IS_PAGE_CHANGE = "(event_type IN ('edit', 'new') AND title IS NOT NULL)"
IS_PAGE_EDIT = "(event_type = 'edit' AND title IS NOT NULL)"

# An edit is a revert if it undoes the length change of the previous edit, made by a different user.
IS_REVERT = """(previous.length_old != previous.length_new AND user != previous.user
    AND length_old = previous.length_new AND length_new = previous.length_old)"""


def get_most_edited_pages(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most edited pages for each wiki."""
    page_stats = (
        deduplicate_events(
            events, "event_type", *PAGE_KEY, "user", "is_bot", "bytes_changed"
        )
        .filter(IS_PAGE_CHANGE)
        .groupBy(*PAGE_KEY)
        .agg(
            *named_columns(
                edits="count(*)",
                editors="count(DISTINCT user)",
                bot_edits="count_if(is_bot)",
                net_bytes=total("bytes_changed"),
            )
        )
    )
    ranked = top_n(page_stats, ["edits DESC", "title"], limit, per=["wiki"])
    return ranked.select(
        "wiki", "place", "title", "edits", "editors", "bot_edits", "net_bytes"
    )


def find_edit_chain_breaks(events: DataFrame) -> DataFrame:
    """Find edits whose `length_old` differs from the `length_new` of the page's previous change."""
    changes = deduplicate_events(
        events, "event_time", "event_type", *PAGE_KEY, "length_old", "length_new"
    )
    return (
        with_previous_row(
            changes.filter(IS_PAGE_CHANGE), PAGE_KEY, HISTORY_ORDER, ["length_new"]
        )
        .filter("event_type = 'edit' AND length_old != previous.length_new")
        .selectExpr(
            "event_id",
            *PAGE_KEY,
            "event_time",
            "previous.event_id AS previous_event_id",
            "try_subtract(length_old, previous.length_new) AS missing_bytes",
        )
    )


def build_edit_history(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated edits, each with the page's `previous` edit and any `extra_columns`."""
    lag_columns = ["user", "length_old", "length_new"]
    edits = deduplicate_events(
        events, "event_time", "event_type", *PAGE_KEY, *lag_columns, *extra_columns
    )
    return with_previous_row(
        edits.filter(IS_PAGE_EDIT).drop("event_type"),
        PAGE_KEY,
        HISTORY_ORDER,
        lag_columns,
    )


def find_reverts(events: DataFrame) -> DataFrame:
    """Find edits that revert the immediately preceding edit, inferred from page length."""
    return (
        build_edit_history(events)
        .filter(IS_REVERT)
        .selectExpr(
            "event_id",
            *PAGE_KEY,
            "event_time",
            "user",
            "previous.event_id AS reverted_event_id",
            "previous.user AS reverted_user",
            f"{times.seconds_between('previous.event_time', 'event_time')} AS seconds_to_revert",
        )
    )


def find_edit_wars(events: DataFrame, min_reverts: int = 3) -> DataFrame:
    """Find pairs of users who each reverted the other on a page, at least `min_reverts` times in total."""
    return (
        find_reverts(events)
        .groupBy(
            *PAGE_KEY,
            *named_columns(
                user_a="least(user, reverted_user)",
                user_b="greatest(user, reverted_user)",
            ),
        )
        .agg(
            *named_columns(
                reverts_by_a="count_if(user < reverted_user)",
                reverts_by_b="count_if(user > reverted_user)",
                first_revert="min(event_time)",
                last_revert="max(event_time)",
            )
        )
        .filter(
            f"least(reverts_by_a, reverts_by_b) > 0 AND reverts_by_a + reverts_by_b >= {min_reverts}"
        )
    )
