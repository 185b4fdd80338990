"""Graph analytics: redelivery clusters, co-editing communities and page transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.analytics.editors import IS_HUMAN
from millrace.analytics.pages import HISTORY_ORDER, IS_PAGE_CHANGE, PAGE_KEY
from millrace.functions.columns import named_columns
from millrace.operators.graph import group_linked_nodes, page_rank
from millrace.operators.ordered import with_previous_row


def find_redelivery_clusters(events: DataFrame) -> DataFrame:
    """Find connected components of batches that share event IDs, with each one's duplicate event count."""
    components = group_linked_nodes(
        events.select("batch_no", "event_id").distinct(), "batch_no", ["event_id"]
    )
    return components.selectExpr(
        "node AS batch_no",
        "group AS cluster_id",
        "nodes AS cluster_batches",
        "memberships - links AS cluster_overcount",
    )


def find_coedit_communities(events: DataFrame) -> DataFrame:
    """Find connected components of human editors linked by changes to the same pages."""
    user_pages = (
        events.filter(f"{IS_HUMAN} AND {IS_PAGE_CHANGE}")
        .select("user", *PAGE_KEY)
        .distinct()
    )
    return group_linked_nodes(user_pages, "user", PAGE_KEY).selectExpr(
        "node AS user",
        "group AS community",
        "nodes AS community_users",
        "links AS community_pages",
    )


def compute_transition_pagerank(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute PageRank over human editors' transitions between consecutively changed pages."""
    sort_columns = [*HISTORY_ORDER, *PAGE_KEY]
    changes = (
        events.filter(f"{IS_HUMAN} AND {IS_PAGE_CHANGE}")
        .select("user", *sort_columns)
        .distinct()
    )
    transitions = (
        with_previous_row(changes, ["user"], sort_columns, [])
        .select(
            *named_columns(
                source="struct(previous.wiki, previous.title)",
                target="struct(wiki, title)",
            )
        )
        .filter("source.wiki != target.wiki OR source.title != target.title")
        .groupBy("source", "target")
        .agg(*named_columns(weight="count(*)"))
    )
    return page_rank(transitions, iterations).select("node.*", "score")
