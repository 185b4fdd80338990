"""Reports on page edits and on human and bot editors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import editors, networks, pages
from millrace.sources.tables import read_table


def top_pages_per_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each wiki's ten most edited pages."""
    return pages.get_most_edited_pages(read_table(spark, data_dir, "landed_events"))


def length_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page length mismatches between consecutive edits, which indicate a missing event."""
    return pages.find_edit_chain_breaks(read_table(spark, data_dir, "landed_events"))


def size_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reverts: edits that restore a page to its length before another user's edit."""
    return pages.find_reverts(read_table(spark, data_dir, "landed_events"))


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages where two users repeatedly revert each other."""
    return pages.find_edit_wars(read_table(spark, data_dir, "landed_events"))


def top_editors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty most active bots and humans per day."""
    return editors.rank_daily_editors(read_table(spark, data_dir, "landed_events"))


def unflagged_bot_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts not flagged as bots that generate ten events within a minute."""
    return editors.detect_unflagged_bursts(read_table(spark, data_dir, "landed_events"))


def wiki_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in human editors for each pair of wikis."""
    return editors.compute_editor_overlap(read_table(spark, data_dir, "landed_events"))


def coedit_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group human editors into communities connected by co-edited pages."""
    return networks.find_coedit_communities(
        read_table(spark, data_dir, "landed_events")
    )


def page_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of editors' page-to-page transitions."""
    return networks.compute_transition_pagerank(
        read_table(spark, data_dir, "landed_events")
    )
