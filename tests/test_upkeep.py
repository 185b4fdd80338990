"""Tests for catalog registration, range reads, compaction, retention and merged tables."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow.parquet as pq

from millrace import ingest
from millrace.plans import lake as plans
from millrace.sources.tables import read_table
from millrace.storage import catalog, upkeep
from millrace.storage.lake import Lake
from millrace.storage.merged import RollupTable, DeduplicatedEventsTable
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    make_change_payload,
    collect_dicts,
    make_envelope,
    frame,
    landed,
    make_partial,
    collect_tuples,
)

HOUR, DAY = 3600, 86400


def append_hourly_events(lake, *hour_offsets):
    rows = (landed(f"e{offset}", offset * HOUR) for offset in hour_offsets)
    lake.events.append(frame(lake.spark, "landed_events", rows))


def ingest_envelopes(lake, *envelopes):
    """Ingest envelopes through a new Lake instance to simulate a separate run."""
    ingest.consume(
        frame(lake.spark, "batch_envelopes", envelopes), Lake(lake.spark, lake.root)
    )


def test_sql_reflects_new_partitions_and_retries_from_another_writer(spark, lake):
    def query_events_and_rollup():
        (rollup_df,) = catalog.read_current_tables(lake, catalog.ROLLUP_VIEW)
        return collect_tuples(
            catalog.query(lake, "SELECT hour, title FROM events")
        ), collect_tuples(rollup_df, "event_count")

    assert query_events_and_rollup() == ([], [])
    ingest_envelopes(lake, make_envelope(1, [make_change_payload("a")], -7 * HOUR))
    assert query_events_and_rollup() == ([("05", "Weir")], [(1,)])
    ingest_envelopes(
        lake,
        make_envelope(2, [make_change_payload("a", title="Retried")], -7 * HOUR),
        make_envelope(3, [make_change_payload("b")], HOUR),
    )
    assert query_events_and_rollup() == ([("05", "Retried"), ("13", "Weir")], [(2,)])
    assert (
        len(
            catalog.query(
                lake, "SELECT * FROM events WHERE dt = '2025-06-02' AND hour = '13'"
            ).inputFiles()
        )
        == 1
    )


def test_externally_written_lake_can_be_compacted_and_queried(spark, tmp_path):
    rows = [landed("a", 0.5), landed("b", 1), landed("c", HOUR)]
    for row in rows:
        partition_dir = tmp_path / "events/dt={dt}/hour={hour}".format(**row)
        partition_dir.mkdir(parents=True, exist_ok=True)
        tz_naive_table = (
            frame(spark, "landed_events", [row]).drop("dt", "hour").toArrow()
        )
        pq.write_table(
            tz_naive_table, partition_dir / f"events-{row['event_id']}.parquet"
        )

    lake = Lake(spark, str(tmp_path))
    upkeep.compact(lake.events)
    events_df = spark.table(f"{catalog.register_lake(lake)}.events")
    assert collect_tuples(events_df, "to_timestamp_ntz(event_time)") == [
        (row["event_time"],) for row in rows
    ]
    assert len(events_df.inputFiles()) == 2


def test_range_read_prunes_partitions_outside_range(lake):
    append_hourly_events(lake, 10, 11, 12, 13, -24 * 600)
    result_df = upkeep.read_hour_range(lake.events, at(11.5 * HOUR), at(12 * HOUR))
    assert collect_tuples(result_df, "dt", "hour") == [
        ("2025-06-02", "23"),
        ("2025-06-03", "00"),
    ]
    assert len(result_df.inputFiles()) == 2
    assert upkeep.read_hour_range(
        lake.events, datetime(2023, 1, 1), datetime(2023, 12, 31)
    ).isEmpty()


def test_compaction_splits_large_partition_evenly_and_skips_open_partition(spark, lake):
    for batch_no in range(6):
        rows = [landed(f"e{batch_no}-{n}", n) for n in range(300)] + [
            landed(f"open{batch_no}", HOUR)
        ]
        lake.events.append(frame(spark, "landed_events", rows))
    rows_before = collect_dicts(lake.events.read())
    closed_partition_bytes = (
        upkeep.get_partition_stats(lake.events).filter("closed").first().size_bytes
    )

    for _ in range(2):
        upkeep.compact(
            Lake(spark, lake.root).events, target_bytes=closed_partition_bytes // 2 + 1
        )
        assert_same_rows(collect_dicts(lake.events.read()), rows_before)
        rows_per_file_df = (
            lake.events.read_with_origin().groupBy("hour", "file").count()
        )
        row_counts = collect_tuples(rows_per_file_df, "hour = '12'", "count")
        assert row_counts[:6] == [(False, 1)] * 6
        assert len(row_counts) <= 8 and all(
            row_count > 800 for _, row_count in row_counts[6:]
        )


def test_partial_aggregate_compaction_is_incremental(spark, lake):
    def append_partials(*rows):
        lake.partials.append(frame(spark, "agg_partials", rows))

    append_partials(
        make_partial(0, 1), make_partial(0, 2, after=60), make_partial(0, 4, after=HOUR)
    )
    upkeep.fold_partials(lake)
    files_before = lake.partials.read().inputFiles()
    upkeep.fold_partials(lake)
    assert lake.partials.read().inputFiles() == files_before

    append_partials(make_partial(0, 8, after=120))
    upkeep.fold_partials(lake)
    assert collect_tuples(lake.partials.read(), "hour", "event_count", "batches") == [
        ("12", 11, 3),
        ("13", 4, None),
    ]


def test_replay_after_compaction_does_not_double_count(spark, lake):
    envelopes = [
        make_envelope(1, [make_change_payload("a")]),
        make_envelope(2, [make_change_payload("b")], HOUR),
    ]
    ingest_envelopes(lake, *envelopes)
    upkeep.fold_partials(lake)
    ingest_envelopes(lake, *envelopes)
    lake.land_once(
        ingest.process_envelopes(
            frame(
                spark,
                "batch_envelopes",
                [make_envelope(3, [make_change_payload("a")], 2 * HOUR)],
            )
        )
    )
    assert (
        lake.events.read().count(),
        collect_tuples(lake.rollup(), "event_count"),
    ) == (2, [(2,)])


def test_expiry_hides_partitions_from_all_readers_but_deletes_only_own_files(
    spark, lake
):
    append_hourly_events(Lake(spark, lake.root), -1)
    append_hourly_events(lake, 0, 1)
    lake.partials.append(frame(spark, "agg_partials", [make_partial(0, 1)]))
    reader = Lake(spark, lake.root)
    assert catalog.query(reader, "SELECT * FROM events").count() == 3

    for delete, hours_on_disk in (
        (False, ["11", "12", "13"]),
        (True, ["11", "13"]),
        (True, ["11", "13"]),
    ):
        lake.events.expire(at(30 * DAY + 1.5 * HOUR), delete=delete)
        assert collect_tuples(catalog.query(reader, "SELECT hour FROM events")) == [
            ("13",)
        ]
        assert collect_tuples(reader.events.read(), "hour") == [("13",)]
        assert [
            hour for (hour,) in collect_tuples(lake.events.with_expired.read(), "hour")
        ] == hours_on_disk
    assert collect_tuples(lake.events.manifest.read(), "hour") == [("11",), ("12",)]
    assert lake.partials.read().count() == 1


def test_rollup_repair_is_idempotent_even_when_sums_overflow(spark, lake):
    events = [
        landed("a"),
        landed("a"),
        *(landed(event_id, 60, bytes_changed=2**63 - 1) for event_id in "bc"),
    ]
    lake.events.append(frame(spark, "landed_events", events))
    lake.partials.append(
        frame(
            spark,
            "agg_partials",
            [make_partial(0, 2), make_partial(120, 1), make_partial(-31 * DAY, 5)],
        )
    )
    corrections = collect_tuples(
        upkeep.repair_rollup(lake), "window_start", "event_count", "total_bytes_changed"
    )
    assert corrections == [(NOON, -1, 0), (at(60), 2, None), (at(120), -1, 0)]
    assert upkeep.repair_rollup(lake).isEmpty()
    assert collect_tuples(lake.rollup(), "event_count") == [(0,), (1,), (2,), (5,)]


def test_late_load_appends_only_changed_rows(spark, tmp_path):
    rollup = RollupTable(spark, str(tmp_path))
    rollup.load(
        frame(spark, "agg_partials", [make_partial(0, 1), make_partial(DAY, 2)]), 1
    )
    files_before = set(rollup.read().inputFiles())
    for _ in range(2):
        rollup.load(
            frame(spark, "agg_partials", [make_partial(0, 4, after=9 * DAY)]), 2
        )
    expected = [(NOON, 5, 2), (at(DAY), 2, 1)]
    assert (
        collect_tuples(rollup.read(), "window_start", "event_count", "last_load")
        == expected
    )
    assert files_before < set(rollup.read().inputFiles())
    assert rollup.log.versions().count() == 3


def test_upsert_counts_redelivered_lines_once_in_overlapping_batches(spark, tmp_path):
    lines = [
        {
            "record_id": record_id,
            "arrived_at": NOON,
            "json_line": json.dumps({"event_id": event_id, "title": record_id}),
        }
        for record_id, event_id in enumerate("abbbc")
    ]
    table = DeduplicatedEventsTable(spark, str(tmp_path))
    table.seed(frame(spark, "landed_events", [landed("a")]))
    table.upsert(frame(spark, "delivery_lines", lines[:3]))
    files_before = set(table.read().inputFiles())
    table.upsert(frame(spark, "delivery_lines", lines))
    expected = [("a", "Weir", 2), ("b", "1", 3), ("c", "4", 1)]
    assert collect_tuples(table.read(), "event_id", "title", "copies") == expected
    assert files_before < set(table.read().inputFiles())


def test_upsert_handles_nulls_duplicate_lines_and_empty_batches(spark, tmp_path):
    table = DeduplicatedEventsTable(spark, str(tmp_path))

    def upsert_and_collect(*lines):
        rows = (
            {
                "record_id": record_id,
                "json_line": json.dumps({"event_id": event_id, "title": title}),
            }
            for record_id, event_id, title in lines
        )
        table.upsert(frame(spark, "delivery_lines", rows))
        return collect_tuples(table.read(), "event_id", "title", "copies", "outcome")

    assert upsert_and_collect() == []
    table.seed(
        frame(
            spark,
            "landed_events",
            [landed(None), landed("a", title=None), landed("a", 1)],
        )
    )
    null_id_row = (None, "Weir", 1, "kept")
    first_batch = [
        (5, "a", "x"),
        (5, "a", "x"),
        (6, None, "x"),
        (8, "b", "x"),
        (7, "b", None),
        (None, "c", "x"),
    ]
    assert upsert_and_collect(*first_batch) == [
        null_id_row,
        ("a", None, 4, "updated"),
        ("b", None, 2, "inserted"),
        ("c", "x", 1, "inserted"),
    ]
    # A line with a null record_id is counted only until its event_id has been seen with a non-null record_id.
    assert upsert_and_collect(
        (None, "a", "y"), (None, "c", "y"), (8, "b", "y"), (9, "b", "y")
    ) == (
        merged_rows := [
            null_id_row,
            ("a", None, 4, "updated"),
            ("b", None, 3, "updated"),
            ("c", "x", 2, "updated"),
        ]
    )
    assert upsert_and_collect((5, "a", "z"), (6, "d", "z"), (9, "b", "z")) == [
        *merged_rows,
        ("d", "z", 1, "inserted"),
    ]


def test_wiki_resolution_rerun_overwrites_previous_output(spark, lake, tmp_path):
    for wiki in ("dewiki", "frwiki"):
        events = [
            landed("a", wiki=wiki, domain="h.example"),
            landed("b", wiki="h.example", domain="h.example"),
        ]
        frame(spark, "landed_events", events).write.parquet(
            str(tmp_path / wiki / "landed_events.parquet")
        )
        plans.resolve_fallback_wikis(spark, str(tmp_path / wiki), lake.root)
        assert collect_tuples(lake.events.read(), "wiki") == [(wiki,)] * 2


def test_wiki_resolution_changes_only_resolved_wikis(spark, data_dir, lake):
    resolutions_df = plans.resolve_fallback_wikis(spark, data_dir, lake.root)
    wiki_by_domain = dict(collect_tuples(resolutions_df, "domain", "resolved_wiki"))
    events_df = read_table(spark, data_dir, "landed_events")
    expected = [
        (
            row | {"wiki": wiki_by_domain[row["wiki"]] or row["wiki"]}
            if row["wiki"] == row["domain"]
            else row
        )
        for row in collect_dicts(events_df)
    ]
    assert_same_rows(
        collect_dicts(lake.events.read().select(*events_df.columns)), expected
    )


def test_lake_audit_matches_written_data(spark, data_dir, duck):
    audit_rows = collect_dicts(plans.lake_audit(spark, data_dir))
    assert all(row.pop("file_count") >= 1 for row in audit_rows)
    expected = duck.sql(
        """SELECT zone, dt, hour, count(*) AS row_count, count(DISTINCT wiki) AS wikis,
            min(moment) AS first_time, max(moment) AS last_time
        FROM (SELECT 'events' AS zone, dt, hour, wiki, event_time AS moment FROM landed_events
            UNION ALL SELECT 'agg', dt, hour, wiki, window_start FROM agg_partials)
        GROUP BY ALL"""
    )
    assert_same_rows(audit_rows, expected.to_arrow_table().to_pylist())


def test_compaction_preserves_rows_and_writes_one_file_per_closed_partition(
    spark, data_dir, duck
):
    partition_stats = collect_dicts(plans.compact_events(spark, data_dir))
    for row in partition_stats:
        files_before = row.pop("files_before")
        files_after = row.pop("files_after")
        assert files_after == (1 if row["closed"] else files_before)
    expected = duck.sql(
        """SELECT dt, hour, rank() OVER (ORDER BY dt DESC, hour DESC) > 1 AS closed,
            count(*) AS event_rows, count(DISTINCT event_id) AS distinct_ids,
            coalesce(sum(abs(bytes_changed)), 0)::BIGINT AS abs_bytes_changed
        FROM landed_events GROUP BY dt, hour"""
    )
    assert_same_rows(partition_stats, expected.to_arrow_table().to_pylist())
