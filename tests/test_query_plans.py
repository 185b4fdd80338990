"""Tests for physical plan properties that determine whether a job scales."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import DataFrameWriter

from millrace.analytics import dashboards, rollups
from millrace.operators import batches
from millrace.operators.dedup import deduplicate_events
from millrace.operators.enrich import enrich, valid_events
from millrace.operators.joins import skew_safe_join
from millrace.operators.measures import MEASURE_INPUT_COLUMNS
from millrace.schemas import EVENT, RECORD, conform_to_schema, with_default_source
from millrace.session import setting
from millrace.sources import json_lines
from millrace.sources.tables import read_table
from millrace.storage import catalog
from millrace.storage.merged import DeduplicatedEventsTable
from millrace.streaming.consumers import DeduplicatingConsumer
from millrace.streaming.editors import EditorSessions
from millrace.streaming.job import MicroBatch
from tests.support import NOON, make_change_payload, frame, landed, make_partial, record

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan(spark, capsys):
    def get_plan(df, mode="simple"):
        with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
            df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def written(plan, monkeypatch):
    """Return a helper that runs an action and returns the plan of each DataFrame it writes to Parquet."""

    def capture_write_plans(action):
        written_dfs = []
        original_parquet = DataFrameWriter.parquet

        def parquet_spy(writer, *args, **options):
            written_dfs.append(writer._df)
            original_parquet(writer, *args, **options)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", parquet_spy)
            action()
        return [plan(df) for df in written_dfs]

    return capture_write_plans


def find_file_scans(plans, path=""):
    return [
        line
        for plan_text in plans
        for line in plan_text.splitlines()
        if "FileScan" in line and path in line
    ]


@pytest.mark.parametrize(
    ("table", "step"),
    [("raw_changes", valid_events), ("delivery_lines", json_lines.convert)],
)
def test_json_is_parsed_once_and_codegen_stays_under_jit_limit(
    spark, sample_dir, plan, table, step
):
    df = step(read_table(spark, sample_dir, table)).filter("wiki = 'enwiki'")
    assert plan(df).count("parseJson") == plan(df).count("from_json") == 1
    assert "Python" not in plan(df)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))))
        < JIT_LIMIT
    )


def test_deduplication_uses_partial_aggregation_and_column_pruning(
    spark, sample_dir, plan
):
    plan_text = plan(
        deduplicate_events(read_table(spark, sample_dir, "landed_events"), "wiki")
    )
    assert plan_text.count("Exchange") == 1
    assert "partial_min" in plan_text
    assert "title" not in plan_text


def test_batch_bundling_shuffles_once_and_prunes_columns(spark, sample_dir, plan):
    records_df = batches.flag_large_batches(
        conform_to_schema(
            with_default_source(read_table(spark, sample_dir, "raw_changes")), RECORD
        )
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan_text = plan(
            batches.bundle_batches(
                enrich(records_df), 60, MEASURE_INPUT_COLUMNS, with_rejects=False
            )
        )
    records_plan, _, sizes_plan = plan_text.partition("BroadcastExchange")
    assert records_plan.count("Exchange") == records_plan.count("parseJson") == 1
    assert not re.search(
        "title|user|payload", records_plan.partition("Exchange")[0] + sizes_plan
    )


def test_top_n_per_group_is_limited_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(
        rollups.get_largest_partials_per_batch(
            read_table(spark, sample_dir, "agg_partials")
        )
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan_text)


def test_dashboard_filter_is_pushed_down_through_view(spark, lake, plan):
    lake.partials.append(frame(spark, "agg_partials", [make_partial(0, 1)]))
    plan_text = plan(
        dashboards.busiest_wikis(
            spark.table(f"{catalog.register_lake(lake)}.edits_per_minute"), NOON
        )
    )
    assert "GreaterThan(window_start" in plan_text
    assert "TakeOrderedAndProject" in plan_text
    assert "bot_count" not in plan_text


def test_largest_changes_query_prunes_partitions_to_one_day(spark, lake, plan):
    lake.events.append(frame(spark, "landed_events", [landed("a")]))
    plan_text = plan(dashboards.get_largest_changes(lake.events.read(), NOON))
    assert re.search(r"PartitionFilters: \[[^]]*= 2025-06-02", plan_text)
    assert "TakeOrderedAndProject" in plan_text


def test_skew_join_splits_hot_key_when_broadcast_is_unavailable(spark, plan):
    ids_df = spark.range(200_000).repartition(8)
    skewed_df = ids_df.selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "sha1(string(id)) AS load"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1m"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k"),
    ):
        joined_df = skew_safe_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        ).selectExpr("max(load)", "sum(count)")
        joined_df.collect()
        assert "skew=true" in plan(joined_df)


def test_stored_activity_is_scanned_once_and_only_for_reopened_sessions(
    spark, tmp_path, written
):
    job = EditorSessions(spark, str(tmp_path))

    def count_activity_scans(batch_number, event):
        plans = written(
            lambda: job.apply(
                frame(spark, "landed_events", [event]), MicroBatch(batch_number)
            )
        )
        return len(find_file_scans(plans, job.activity.path))

    assert count_activity_scans(1, landed("first")) == 0
    assert count_activity_scans(2, landed("hours later", 4 * 3600)) == 0
    assert count_activity_scans(3, landed("soon after the first", 60)) == 1
    assert "title" not in job.prepare(frame(spark, "landed_events", [])).columns


def test_upsert_aggregates_once_and_prunes_event_columns_on_replay(
    spark, tmp_path, written
):
    events_table = DeduplicatedEventsTable(spark, str(tmp_path))
    events_table.seed(frame(spark, "landed_events", [landed("a")]))
    rows = (
        {"record_id": record_id, "json_line": json.dumps({"event_id": event_id})}
        for record_id, event_id in enumerate("ab", 7)
    )
    lines_df = frame(spark, "delivery_lines", rows)

    upsert_plans = written(lambda: events_table.upsert(lines_df))
    assert "".join(upsert_plans).count("partial_count") == 1
    assert len(find_file_scans(upsert_plans[-1:])) == 2

    (table_scan,) = find_file_scans(
        written(lambda: events_table.upsert(lines_df)), events_table.log.table.path
    )
    assert [
        name for name in EVENT if name in table_scan.partition("ReadSchema")[2]
    ] == ["event_id"]
    assert "GreaterThanOrEqual(last_record_id,7)" in table_scan


def test_new_events_and_invalid_records_are_selected_in_one_pass(spark, lake, written):
    job = DeduplicatingConsumer(lake)
    prepared_df = job.prepare(
        frame(
            spark,
            "raw_changes",
            [record(1, 1, make_change_payload("a")), record(2, 1, "{")],
        )
    )
    (dedup_plan,) = (
        plan_text
        for plan_text in written(lambda: job.apply(prepared_df, MicroBatch(1)))
        if "partial_min(struct(" in plan_text
    )
    assert "Join" not in dedup_plan
    assert dedup_plan.count("Scan") == dedup_plan.count("parseJson") == 1
