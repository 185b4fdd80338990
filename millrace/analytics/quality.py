"""Checks on what the feed sends and on what the lake holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import json, times
from millrace.functions.columns import named_columns
from millrace.operators.dedup import deduplicate_events
from millrace.schemas import EVENT_CONTENT_COLUMNS, LANDING_HOUR, WINDOW
from millrace.session import checkpoint

# True when the event had no wiki and its domain was used as a fallback.
IS_FALLBACK = "coalesce(wiki = domain, false)"

LATENESS_CUTOFFS = {
    "over_minute": 60,
    "over_ten_minutes": 600,
    "over_hour": 3600,
    "over_day": 86400,
}


def profile_partitions(events: DataFrame) -> DataFrame:
    """Count missing values, fallback wikis and events from other dates in each ingestion partition."""
    return events.groupBy(*LANDING_HOUR).agg(
        *named_columns(
            event_rows="count(*)",
            no_user="count_if(coalesce(user, '') = '')",
            no_title="count_if(coalesce(title, '') = '')",
            no_type="count_if(coalesce(event_type, '') = '')",
            host_as_wiki=f"count_if({IS_FALLBACK})",
            edits_without_bytes="count_if(event_type = 'edit' AND bytes_changed IS NULL)",
            other_day=f"count_if({times.day('event_time')} != dt)",
        )
    )


def compute_lateness(events: DataFrame) -> DataFrame:
    """Summarize the lateness of distinct events per wiki, from the end of their minute window to ingestion."""
    minute_end = times.shift(times.floor("event_time", times.MINUTE), times.MINUTE)
    late_count_exprs = {
        name: f"count_if(lateness > {seconds})"
        for name, seconds in LATENESS_CUTOFFS.items()
    }
    return (
        deduplicate_events(events, "event_time", "wiki", "ingested_at")
        .select(
            "*",
            *named_columns(lateness=times.seconds_between(minute_end, "ingested_at")),
        )
        .groupBy("wiki")
        .agg(
            *named_columns(
                events="count(*)", dated_ahead="count_if(event_time > ingested_at)"
            ),
            *named_columns(**late_count_exprs, max_lateness_s="max(lateness)"),
        )
    )


def compute_redelivery_stats(events: DataFrame) -> DataFrame:
    """Compute the redelivery overcount and maximum ingestion gap between duplicates per wiki.

    Duplicates are compared by a 64-bit content hash to reduce shuffle size.
    """
    content_hash = f"xxhash64({', '.join(f'{name}, isnull({name})' for name in EVENT_CONTENT_COLUMNS)})"
    per_id = events.groupBy("wiki", "event_id").agg(
        *named_columns(
            copies="count(*)",
            conflicting=f"min({content_hash}) != max({content_hash})",
            gap=times.seconds_between("min(ingested_at)", "max(ingested_at)"),
        )
    )
    return per_id.groupBy("wiki").agg(
        *named_columns(
            event_rows="sum(copies)",
            distinct_ids="count(*)",
            repeated_ids="count_if(copies > 1)",
            conflicting_ids="count_if(conflicting)",
            overcount="(sum(copies) - count(*)) / count(*)",
            max_repeat_gap_s="max(gap)",
        )
    )


def reconcile(events: DataFrame, partials: DataFrame) -> DataFrame:
    """Reconcile event row counts against the partial aggregates, per minute and wiki."""
    event_counts = events.groupBy(
        *named_columns(window_start=times.floor("event_time", times.MINUTE)), "wiki"
    ).agg(
        *named_columns(event_rows="count(*)", distinct_ids="count(DISTINCT event_id)")
    )
    partial_totals = partials.groupBy(*WINDOW).agg(
        *named_columns(partial_events="sum(event_count)")
    )
    status = """CASE WHEN partial_events IS NULL THEN 'only_events'
        WHEN event_rows IS NULL THEN 'only_partials'
        WHEN event_rows = partial_events THEN 'match'
        WHEN event_rows > partial_events THEN 'more_events'
        ELSE 'more_partials' END"""
    return (
        event_counts.join(partial_totals, list(WINDOW), "full")
        .select("*", *named_columns(status=status))
        .fillna(0)
    )


def build_fallback_wiki_mapping(events: DataFrame) -> DataFrame:
    """Map each domain used as a fallback to the most common wiki among its non-fallback events."""
    per_wiki = (
        events.filter("domain IS NOT NULL")
        .groupBy("domain", "wiki")
        .agg(*named_columns(event_rows="count(*)", ids="count(DISTINCT event_id)"))
    )
    wiki_mapping = per_wiki.groupBy("domain").agg(
        *named_columns(
            fallback_rows=f"sum(if({IS_FALLBACK}, event_rows, 0))",
            resolved_wiki=f"min_by(wiki, struct(-ids, wiki)) FILTER (WHERE NOT {IS_FALLBACK})",
            evidence=f"max(if({IS_FALLBACK}, 0, ids))",
        )
    )
    return wiki_mapping.filter("fallback_rows > 0")


def with_resolved_wikis(events: DataFrame, wiki_mapping: DataFrame) -> DataFrame:
    """Replace fallback wikis with their resolved values, where known. Only fallback rows are joined."""
    corrected = (
        events.filter(IS_FALLBACK)
        .join(wiki_mapping, "domain", "left")
        .withColumn("wiki", F.coalesce("resolved_wiki", "wiki"))
    )
    return events.filter(f"NOT {IS_FALLBACK}").unionByName(
        corrected.select(*events.columns)
    )


def profile_payload_schema(records: DataFrame) -> DataFrame:
    """Profile payload fields and their JSON types at the top level and under `meta` and `length`."""
    payload = json.JsonDocument("payload")
    parent_entries = ", ".join(
        f"'{parent}', {payload.cast(path, 'map<string, variant>')}"
        for parent, path in {"$": "", "meta": "meta", "length": "length"}.items()
    )
    # The sentinel parent '' has no fields and yields one row per record, so the same pass counts the records.
    field_stats = checkpoint(
        payload.parse(records)
        .filter(payload.is_object())
        .selectExpr(
            "arrival_ts",
            f"explode(map({parent_entries}, '', NULL)) AS (parent, members)",
        )
        .selectExpr(
            "arrival_ts", "parent", "explode_outer(members) AS (member_name, value)"
        )
        .groupBy(
            "parent", "member_name", *named_columns(json_type=json.type_name("value"))
        )
        .agg(
            *named_columns(
                record_count="count(*)",
                first_seen="min(arrival_ts)",
                last_seen="max(arrival_ts)",
            )
        )
    )
    total_records = (
        field_stats.filter("parent = ''").agg(F.sum("record_count")).scalar()
    )
    share = (F.col("record_count") / total_records).alias("record_share")
    return field_stats.filter("member_name IS NOT NULL").select(
        "parent",
        "member_name",
        "json_type",
        "record_count",
        share,
        "first_seen",
        "last_seen",
    )
