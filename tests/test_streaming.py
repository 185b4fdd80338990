"""Tests for streaming jobs with late data, out-of-order arrival and failures between writes."""

from __future__ import annotations

import json
import os
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from millrace.operators.sessions import sessionize
from millrace.plans import streams
from millrace.sources import keyed_log
from millrace.sources.tables import read_stream, read_table
from millrace.storage import change_log, upkeep
from millrace.storage.lake import Lake
from millrace.streaming import consumers
from millrace.streaming.editors import EditorSessions
from millrace.streaming.incidents import LagIncidents
from millrace.streaming.job import MicroBatch
from millrace.streaming.monitoring import MonitoredConsumer, newest_arrival
from millrace.streaming.pages import NewPageFollowups, PageState
from millrace.streaming.producer import Producer
from millrace.streaming.rankings import BusiestWikis
from millrace.streaming.replay import run_steps, assign_steps, replay
from tests.model import ReferenceModel
from tests.support import (
    NOON,
    SQL,
    assert_same_rows,
    at,
    make_change_payload,
    collect_dicts,
    make_envelope,
    frame,
    landed,
    record,
    collect_tuples,
)


def fail(*_):
    raise OSError("a made-up outage")


@pytest.mark.parametrize(
    ("name", "job", "table"),
    [
        ("stream_busiest_wikis", BusiestWikis, "agg_partials"),
        ("stream_editor_sessions", EditorSessions, "landed_events"),
        ("stream_page_state", PageState, "landed_events"),
        ("stream_new_page_followups", NewPageFollowups, "landed_events"),
    ],
)
def test_results_are_independent_of_arrival_order(
    spark, data_dir, duck, tmp_path, name, job, table
):
    source_df = read_table(spark, data_dir, table)
    result_df = replay(
        job(spark, str(tmp_path)),
        source_df,
        "hash(*)",
        step_rows=source_df.count() // 2 + 1,
    )
    assert_same_rows(
        collect_dicts(result_df), duck.sql(SQL[name]).to_arrow_table().to_pylist()
    )


def test_late_event_updates_published_rollup(spark, lake):
    week_seconds = 7 * 86400
    records_df = frame(
        spark,
        "raw_changes",
        [
            record(1, 1, make_change_payload("a")),
            record(2, 2, make_change_payload("b", 30), week_seconds),
        ],
    )
    job = consumers.LateDataRollup(lake)
    snapshots = [
        collect_tuples(job.read(), "window_start", "event_count", "late_count")
        for _ in run_steps(job, assign_steps(records_df, "batch_no", step_rows=1))
    ]
    assert snapshots == [[(NOON, 1, 0)], [(NOON, 2, 1)]]
    assert collect_tuples(lake.partials.read(), "dt") == [
        ("2025-06-02",),
        ("2025-06-09",),
    ]


def line(record_id, json_line):
    return {"record_id": record_id, "arrived_at": NOON, "json_line": json_line}


@pytest.mark.parametrize(
    ("job", "table", "failing_zone", "steps"),
    [
        (
            consumers.EnvelopeConsumer,
            "batch_envelopes",
            "partials",
            [
                [make_envelope(1, [make_change_payload("a")])],
                [
                    make_envelope(2, [make_change_payload("a")]),
                    make_envelope(3, [make_change_payload("b")]),
                ],
            ],
        ),
        (
            consumers.DeduplicatingConsumer,
            "raw_changes",
            "partials",
            [
                [record(1, 1, make_change_payload("a"))],
                [
                    record(2, 2, make_change_payload("a", 600)),
                    record(3, 2, make_change_payload("b")),
                ],
            ],
        ),
        (
            consumers.Delivery,
            "delivery_lines",
            "errors",
            [
                [line(2 * n, json.dumps({"event_id": event_id})), line(2 * n + 1, None)]
                for n, event_id in enumerate("ab")
            ],
        ),
    ],
)
def test_restart_recovers_from_failure_between_writes(
    spark, lake, tmp_path, job, table, failing_zone, steps
):
    input_dir = str(tmp_path / "inbox")

    def append_and_consume(target_lake, rows):
        frame(spark, table, rows).coalesce(1).write.mode("append").parquet(input_dir)
        job(target_lake).catch_up(read_stream(spark, input_dir, table))

    append_and_consume(lake, steps[0])
    failing_lake = Lake(spark, lake.root)
    getattr(failing_lake, failing_zone)._write = fail
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        append_and_consume(failing_lake, steps[1])
    assert (lake.events.read().count(), getattr(lake, failing_zone).read().count()) == (
        2,
        1,
    )

    append_and_consume(Lake(spark, lake.root), [])
    assert collect_tuples(lake.events.read(), "event_id") == [("a",), ("b",)]
    assert getattr(lake, failing_zone).read().count() == 2


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = EditorSessions(spark, str(tmp_path))
    initial_events = [
        landed("a", -1799),
        landed("b", 0),
        landed("c", 3500),
        landed("d", 5300),
    ]
    job.apply(frame(spark, "landed_events", initial_events), MicroBatch(1))
    assert collect_tuples(job.read(), "session_start", "events") == [
        (at(-1799), 2),
        (at(3500), 1),
        (at(5300), 1),
    ]
    for _ in range(2):
        job.apply(
            frame(spark, "landed_events", [landed("bridge", 1750)]), MicroBatch(2)
        )
        assert collect_tuples(job.read(), "session_start", "events") == [
            (at(-1799), 4),
            (at(5300), 1),
        ]


def test_sessions_handle_nulls_duplicate_ids_and_empty_batches(spark, tmp_path):
    midnight = 12 * 3600
    overnight_events = [landed(f"n{n}", midnight + 1500 * n) for n in range(-2, 3)]
    null_time_event = landed("t", event_time=None)
    null_user_event = landed("u", user=None)
    batches = [
        [],
        [
            *overnight_events,
            *overnight_events,
            null_time_event,
            null_user_event,
            landed(None, user="", wiki=None, is_bot=None),
        ],
        [null_time_event, null_user_event],
        [],
        [
            landed(
                "n-2", midnight + 4000, wiki="dewiki", event_type="log", is_bot=True
            ),
            landed("inside", midnight + 1, event_type=None),
            landed("n0", midnight - 4800),
        ],
    ]
    job = EditorSessions(spark, str(tmp_path))
    for batch_id, events in enumerate(batches, 1):
        job.apply(frame(spark, "landed_events", events), MicroBatch(batch_id))
    expected = [
        ("", NOON, NOON, 0, 0, 0, None),
        ("Miller", at(midnight - 4800), at(midnight - 4800), 1, 1, 1, False),
        ("Miller", at(midnight - 3000), at(midnight + 4000), 6, 5, 2, True),
    ]
    assert collect_tuples(job.read()) == expected
    assert (
        collect_tuples(sessionize(frame(spark, "landed_events", sum(batches, []))))
        == expected
    )


@pytest.mark.parametrize("failing", ["activity", "sessions"])
def test_session_batch_retry_recovers_from_partial_write(spark, tmp_path, failing):
    job = EditorSessions(spark, str(tmp_path))
    failing_job = EditorSessions(spark, str(tmp_path))
    (
        failing_job.activity if failing == "activity" else failing_job.sessions.table
    )._write = fail
    first_df, second_df, third_df = (
        frame(spark, "landed_events", [landed(f"e{n}", 1000 * n)]) for n in range(3)
    )
    job.apply(first_df, MicroBatch(1))
    with pytest.raises(OSError, match="made-up outage"):
        failing_job.apply(second_df, MicroBatch(2))
    job.apply(second_df, MicroBatch(2))
    job.apply(third_df, MicroBatch(3))
    assert collect_tuples(job.read(), "session_start", "session_end", "events") == [
        (NOON, at(2000), 3)
    ]


def test_lag_incident_is_raised_updated_and_resolved(spark, tmp_path):
    def apply_lags(*lags_by_minute):
        runs = [
            {
                "consumer": "writer",
                "processed_at": at(60 * minute),
                "newest_arrival_ts": at(60 * minute - lag),
            }
            for minute, lag in lags_by_minute
        ]
        job = LagIncidents(spark, str(tmp_path))
        job.apply(
            frame(spark, "consumer_runs", runs), MicroBatch(lags_by_minute[0][0] + 1)
        )
        return collect_tuples(
            job.read(),
            "first_minute",
            "last_minute",
            "raised_at",
            "peak_lag_ms",
            "ongoing",
        )

    assert apply_lags((0, 70), (1, 61)) == []
    assert apply_lags((2, 61)) == [(NOON, at(120), at(180), 70_000, True)]
    assert apply_lags((3, 80), (4, 60)) == [(NOON, at(180), at(180), 80_000, False)]


def test_freshness_monitor_accounts_for_every_record(spark, data_dir):
    steps = collect_dicts(streams.live_freshness_monitor(spark, data_dir))
    assert (
        sum(step["record_count"] for step in steps)
        == read_table(spark, data_dir, "raw_changes").count()
    )
    for step in steps:
        elapsed_seconds = (step["queryable_at"] - step["started_at"]).total_seconds()
        assert step["events_per_second"] == pytest.approx(
            step["record_count"] / elapsed_seconds
        )
        assert step["step_ms"] <= step["queryable_after_ms"] < 600_000
    lags = [step["lag_ms"] for step in sorted(steps, key=lambda step: step["step_no"])]
    assert lags == sorted(lags, reverse=True) and not any(lags[-1:])


def test_backlog_drains_in_bounded_micro_batches_with_decreasing_lag(
    spark, lake, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    for n in range(3):
        backlog_df = frame(
            spark, "raw_changes", [record(n, n, make_change_payload(f"e{n}"), 100 * n)]
        )
        backlog_df.coalesce(1).write.mode("append").parquet(input_dir)
    job = MonitoredConsumer(lake, lambda since: newest_arrival(spark, input_dir, since))
    job.catch_up(read_stream(spark, input_dir, "raw_changes", step_bytes=1))
    assert collect_tuples(job.read(), "step_no", "record_count", "lag_ms") == [
        (1, 1, 200_000),
        (2, 1, 100_000),
        (3, 1, 0),
    ]


def test_catch_up_respects_source_batch_boundaries_and_row_limit(spark, data_dir, duck):
    progress = {
        row["batch_no"]: row
        for row in collect_dicts(streams.stream_backlog_catchup(spark, data_dir))
    }
    batches = duck.sql(
        "SELECT batch_no, count(*), max(arrival_ts) FROM raw_changes GROUP BY 1 ORDER BY min(seq)"
    )
    ordered_batches = batches.fetchall()
    assert {n: row["record_count"] for n, row in progress.items()} == {
        n: size for n, size, _ in ordered_batches
    }
    assert all(
        progress[row["batch_no"]]["enriched"] == row["enriched"]
        for row in ReferenceModel(data_dir).batch_fingerprint()
    )

    row_limit = -(-sum(size for _, size, _ in ordered_batches) // 4)
    arrivals = []
    for expected_step_no, (step_no, step_batches) in enumerate(
        groupby(ordered_batches, lambda batch: progress[batch[0]]["step_no"]), 1
    ):
        batch_numbers, sizes, latest_arrivals = zip(*step_batches, strict=True)
        assert step_no == expected_step_no and (
            sum(sizes) <= row_limit or len(sizes) == 1
        )
        arrivals += latest_arrivals
        lag = max(arrival for *_, arrival in ordered_batches) - max(arrivals)
        assert {progress[batch_no]["lag_ms"] for batch_no in batch_numbers} == {
            lag // timedelta(milliseconds=1)
        }


def test_replay_resumes_after_restart_without_reprocessing(spark, lake):
    lines_df = frame(
        spark,
        "delivery_lines",
        (line(n, json.dumps({"event_id": "a"})) for n in range(4)),
    )
    next(
        run_steps(
            consumers.Delivery(lake), assign_steps(lines_df, "record_id", step_rows=2)
        )
    )
    assert lake.events.read().count() == 2
    for _ in range(2):
        assert (
            replay(
                consumers.Delivery(Lake(spark, lake.root)), lines_df, "record_id"
            ).count()
            == 4
        )


def test_producer_completes_frames_across_restarts_and_appends_to_existing_log(
    spark, tmp_path
):
    raw_lines = [
        b"data: {}",
        b"",
        b'data: {"n":',
        b"data: 1",
        b"data: }",
        b"",
        b"data: {}",
    ]
    rows = (
        {"line_id": n, "connection_id": 1, "raw_line": raw_line}
        for n, raw_line in enumerate(raw_lines)
    )
    lines_df = frame(spark, "feed_lines", rows)
    log_dir = str(tmp_path / "log")
    keyed_log.produce(lines_df.filter("line_id < 2"), log_dir)
    for batch_id, condition in ((1, "= 2"), (2, "= 3"), (3, "> 3"), (3, "> 3")):
        Producer(spark, log_dir).apply(
            lines_df.filter(f"line_id {condition}"), MicroBatch(batch_id)
        )
    assert collect_tuples(
        keyed_log.read(spark, log_dir), "key_position", "string(value)"
    ) == [(1, "{}"), (2, '{"n":1}')]


@pytest.mark.parametrize("job", [EditorSessions, PageState, NewPageFollowups])
def test_small_batch_preserves_existing_files_until_compaction(
    spark, tmp_path, monkeypatch, job
):
    def apply_batch(batch_id, *events):
        job(spark, str(tmp_path)).apply(
            frame(spark, "landed_events", events), MicroBatch(batch_id)
        )
        return job(spark, str(tmp_path)).read()

    before_df = apply_batch(
        1,
        *(
            landed(f"e{n}", title=f"p{n}", user=f"u{n}", event_type="new")
            for n in range(50)
        ),
    )
    edit = landed("late", 60, title="p1", user="u2")
    after_df = apply_batch(2, edit)
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    assert (
        len(set(expected := collect_tuples(after_df)) - set(collect_tuples(before_df)))
        == 1
    )

    monkeypatch.setattr(change_log, "FOLD_INTERVAL", 3)
    compacted_df = apply_batch(3, edit)
    assert (collect_tuples(compacted_df), len(compacted_df.inputFiles())) == (
        expected,
        1,
    )


def test_compaction_during_micro_batch_does_not_affect_results(spark, lake):
    def compact_then_append(df, original_append=lake.partials.append):
        maintenance_lake = Lake(spark, lake.root)
        upkeep.compact(maintenance_lake.events)
        upkeep.fold_partials(maintenance_lake)
        original_append(df)

    lake.partials.append = compact_then_append
    envelopes_df = frame(
        spark,
        "batch_envelopes",
        (make_envelope(n, [make_change_payload(f"e{n}")], 1800 * n) for n in range(4)),
    )
    rollup_df = replay(
        consumers.EnvelopeConsumer(lake), envelopes_df, "invocation_id", step_rows=1
    )
    assert (collect_tuples(rollup_df, "event_count"), lake.events.read().count()) == (
        [(4,)],
        4,
    )
    for zone in (lake.events, lake.partials):
        assert collect_tuples(upkeep.get_partition_stats(zone), "files") == [(1,), (2,)]


@pytest.mark.parametrize(
    "job", [consumers.LateDataRollup, consumers.DeduplicatingConsumer]
)
def test_rollup_streams_count_and_quarantine_invalid_records(spark, lake, job):
    replay(
        job(lake),
        frame(
            spark,
            "raw_changes",
            [record(1, 1, make_change_payload("a")), record(2, 1, "{")],
        ),
        "batch_no",
    )
    assert collect_tuples(lake.quarantine.read(), "seq", "payload") == [(2, "{")]
    assert collect_tuples(lake.summaries.read(), "enriched", "undecodable") == [(1, 1)]


def test_deduplication_handles_nulls_repeated_rows_and_invalid_duplicates(
    spark, lake, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    null_time_payload = make_change_payload("b", timestamp=None)
    duplicate_records = [
        record(2, 1, make_change_payload("a", 600)),
        record(1, 1, make_change_payload("a")),
        record(3, 1, null_time_payload),
        record(4, 1, null_time_payload),
    ]
    batches = [
        [
            *duplicate_records,
            *duplicate_records,
            record(5, 1, None),
            record(6, 1, "{"),
            record(None, 1, make_change_payload("c")),
            record(None, 1, "{"),
        ],
        [],
        [
            record(7, 2, make_change_payload("a", 60)),
            record(8, None, make_change_payload("b", 120)),
            record(3, 1, null_time_payload),
        ],
    ]
    job = consumers.DeduplicatingConsumer(lake)
    for records in batches:
        frame(spark, "raw_changes", records).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        job.catch_up(read_stream(spark, input_dir, "raw_changes"))
    assert collect_tuples(lake.events.read(), "event_id", "seq") == [("a", 1), ("b", 8)]
    assert collect_tuples(lake.quarantine.read(), "seq") == [(3,), (4,), (5,), (6,)]
    assert collect_tuples(job.read(), "window_start", "event_count") == [
        (NOON, 1),
        (at(120), 1),
    ]


def test_state_retains_raw_payload_only_for_invalid_records(spark, lake):
    records_df = frame(
        spark,
        "raw_changes",
        [record(1, 1, make_change_payload("a")), record(2, 1, "{")],
    )
    prepared_df = consumers.DeduplicatingConsumer(lake).prepare(
        records_df.selectExpr("*", "base64(binary(payload)) AS data")
    )
    content_rows = collect_tuples(
        prepared_df.filter("content IS NOT NULL").select("content.*"),
        "seq",
        "title",
        "payload",
        "data",
    )
    assert content_rows == [(1, "Weir", None, None), (2, None, "{", "ew==")]


def test_stream_with_trigger_interval_stays_active(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = consumers.LateDataRollup(lake, window_seconds=10)
    query = job.start(read_stream(spark, str(input_dir), "raw_changes"), "1 second")
    try:
        for n in (1, 2):
            batch_df = frame(
                spark, "raw_changes", [record(n, n, make_change_payload("a", 10 * n))]
            )
            batch_df.coalesce(1).write.mode("append").parquet(str(input_dir))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_tuples(job.read(), "window_start") == [(at(10),), (at(20),)]
