"""Tests for the data that ingest jobs write to the lake, including after retries and interrupted runs."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from millrace import ingest
from millrace.operators import batches
from millrace.schemas import EVENT
from millrace.session import setting
from millrace.sources import envelopes
from millrace.sources.tables import read_table
from millrace.storage.lake import Lake
from tests.support import (
    NOON,
    at,
    make_change_payload,
    make_envelope,
    frame,
    record,
    collect_tuples,
)

SECONDS_PER_HOUR = 3600


def calls(spark, *rows):
    return frame(spark, "batch_envelopes", rows)


def list_data_files(location):
    return sorted(Path(urlparse(location).path).glob("*.parquet"))


def test_batch_writes_events_and_sorted_partial_aggregates(spark, lake):
    payloads = [
        make_change_payload("a", 61),
        make_change_payload("b", 5, type="new", bot=True, length={"new": 9}),
        make_change_payload("c", 58, length={"old": 30, "new": 10}),
        make_change_payload("d", 5, wiki="dewiki", length=None),
    ]
    (summary,) = ingest.consume(
        calls(spark, make_envelope(1, payloads, 70)), lake
    ).collect()

    assert (summary.received, summary.enriched, summary.windows) == (4, 4, 3)
    assert summary.events_location == f"{lake.root}/events/dt=2025-06-02/hour=12"
    (events_file,), (partials_file,) = list_data_files(
        summary.events_location
    ), list_data_files(summary.agg_location)
    assert pq.read_schema(events_file).names[: len(EVENT)] == list(EVENT)
    assert pq.read_metadata(events_file).row_group(0).column(0).compression == "SNAPPY"
    assert pq.ParquetFile(partials_file).read()["wiki"].to_pylist() == [
        "dewiki",
        "enwiki",
        "enwiki",
    ]
    assert collect_tuples(lake.events.read().select("ingested_at").distinct()) == [
        (at(70),)
    ]
    assert collect_tuples(lake.rollup()) == [
        (NOON, "dewiki", 1, 1, 0, 0, 0, 0),
        (NOON, "enwiki", 2, 1, 1, 1, -20, 20),
        (at(60), "enwiki", 1, 1, 0, 0, 25, 25),
    ]


def test_deduplication_ignores_invalid_records(spark):
    payloads = [
        make_change_payload("a", timestamp=None),
        make_change_payload("a", title="Z"),
        make_change_payload("a", title="A"),
        "{",
    ]
    processed = batches.process(
        envelopes.explode_records(calls(spark, make_envelope(1, payloads)))
    )
    assert collect_tuples(processed.events(), "title") == [("Z",)]
    count_columns = ["received", "undecodable", "dropped", "duplicates", "enriched"]
    assert collect_tuples(processed.summaries(), *count_columns) == [(3, 1, 1, 1, 1)]


def test_batch_without_valid_events_writes_no_events_or_partials(spark, lake):
    summaries_df = ingest.consume(
        calls(spark, make_envelope(1, []), make_envelope(2, ["[]"])), lake
    )
    empty_batch_id = hashlib.sha1(b"").hexdigest()[:16]
    assert (
        collect_tuples(summaries_df, "batch_id", "events_location")
        == [(empty_batch_id, None)] * 2
    )
    assert lake.events.read().inputFiles() == lake.partials.read().inputFiles() == []


def test_byte_sum_overflow_is_null_at_every_aggregation_level(spark, lake):
    def make_edit(event_id, size, wiki):
        return make_change_payload(event_id, wiki=wiki, length={"old": 0, "new": size})

    max_long = 2**63 - 1
    first_batch = [
        make_edit("a", max_long, "within"),
        make_edit("b", max_long, "within"),
        make_edit("c", max_long, "across"),
    ]
    first_batch += [
        make_edit("d", max_long, "back"),
        make_edit("e", max_long, "back"),
        make_edit("f", -max_long, "back"),
    ]
    second_batch = [
        make_edit("g", 25, "within"),
        make_edit("h", 25, "across"),
        make_edit("i", 25, "usual"),
    ]
    ingest.consume(
        calls(spark, make_envelope(1, first_batch), make_envelope(2, second_batch)),
        lake,
    )
    assert collect_tuples(
        lake.rollup(), "wiki", "event_count", "total_bytes_changed", "abs_bytes_changed"
    ) == [
        ("across", 2, None, None),
        ("back", 3, max_long, None),
        ("usual", 1, 25, 25),
        ("within", 3, None, None),
    ]


def test_second_source_file_preserves_existing_quarantine_and_summaries(
    spark, lake, tmp_path
):
    for filename in ("first.json", "second.json"):
        (tmp_path / filename).write_text(
            json.dumps({"Records": make_envelope(0, ["7"])["records"]})
        )
    for filename in ("first.json", "second.json", "first.json"):
        ingest.consume(envelopes.read_json(spark, str(tmp_path / filename)), lake)
    assert lake.quarantine.read().count() == lake.summaries.read().count() == 2


def test_retry_overwrites_only_its_own_batch(spark, lake):
    initial_envelopes = [
        make_envelope(1, [make_change_payload("a"), make_change_payload("b")]),
        make_envelope(2, [make_change_payload("b"), make_change_payload("c"), "7"]),
    ]
    retry_envelope = make_envelope(
        3, [make_change_payload("b"), make_change_payload("a", title="Retried")], 60
    )
    ingest.consume(calls(spark, *initial_envelopes), lake)
    for _ in range(2):
        ingest.consume(
            calls(spark, retry_envelope, initial_envelopes[1]), Lake(spark, lake.root)
        )

    expected = [
        (2, "b", "Weir"),
        (2, "c", "Weir"),
        (3, "a", "Retried"),
        (3, "b", "Weir"),
    ]
    assert (
        collect_tuples(lake.events.read(), "batch_no", "event_id", "title") == expected
    )
    assert collect_tuples(lake.partials.read(), "batch_no", "event_count") == [
        (2, 2),
        (3, 2),
    ]
    assert collect_tuples(lake.quarantine.read(), "batch_no", "seq", "reason") == [
        (2, 2, "not an object")
    ]
    assert collect_tuples(lake.summaries.read(), "batch_no") == [(1,), (2,), (3,)]


def test_retry_in_next_hour_completes_write_in_original_partition(spark, lake):
    def process_envelopes(*rows):
        return ingest.process_envelopes(calls(spark, *rows))

    lake.land_once(process_envelopes(make_envelope(1, [make_change_payload("other")])))
    lake.land_missing_events(
        process_envelopes(
            make_envelope(2, [make_change_payload("a"), make_change_payload("b")])
        )
    )
    retry_batch = process_envelopes(
        make_envelope(
            3, [make_change_payload("b"), make_change_payload("a")], SECONDS_PER_HOUR
        )
    )
    for _ in range(2):
        lake.land_once(retry_batch)
        assert collect_tuples(lake.events.read(), "event_id", "hour") == [
            ("a", "12"),
            ("b", "12"),
            ("other", "12"),
        ]
        assert collect_tuples(lake.partials.read(), "event_count", "hour") == [
            (1, "12"),
            (2, "12"),
        ]
    lake.land(process_envelopes(make_envelope(1, [make_change_payload("other")])))
    assert collect_tuples(lake.rollup(), "event_count") == [(3,)]


def test_only_large_batches_are_split_and_output_is_unchanged(
    spark, data_dir, monkeypatch
):
    def collect_outputs(processed):
        output_dfs = (
            processed.summaries(),
            processed.events(),
            processed.partials(),
            processed.rejects(),
        )
        return [collect_tuples(df) for df in output_dfs]

    id_prefixes = "e\uff21\U0001d400"
    large_batch_records = [
        record(n, -101, make_change_payload(f"{id_prefixes[n % 3]}{n % 290}"))
        for n in range(300)
    ]
    large_batch_records += [record(n, -102, None) for n in range(300)]
    records_df = read_table(spark, data_dir, "raw_changes").union(
        frame(spark, "raw_changes", large_batch_records)
    )
    expected = collect_outputs(batches.process(records_df))

    monkeypatch.setattr(batches, "MAX_GATHERED_RECORDS", 100)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        split_result = batches.process(records_df)
    assert collect_outputs(split_result) == expected
    split_batches_df = (
        split_result.bundles.filter("NOT is_header").select("batch_no").distinct()
    )
    assert collect_tuples(split_batches_df) == collect_tuples(
        records_df.groupBy("batch_no").count().filter("count > 100"), "batch_no"
    )


def capture(spark, payloads):
    raw_lines = [
        line for payload in payloads for line in (f"data: {payload}".encode(), b"")
    ]
    rows = (
        {
            "line_id": line_id,
            "connection_id": 1,
            "received_at": at(line_id),
            "raw_line": line,
        }
        for line_id, line in enumerate(raw_lines)
    )
    return frame(spark, "feed_lines", rows)


def test_backfill_is_idempotent(spark, lake):
    lines_df = capture(spark, [make_change_payload(event_id) for event_id in "ababc"])
    for _ in range(2):
        summaries_df = ingest.backfill(
            lines_df,
            Lake(spark, lake.root),
            chunk_size=2,
            processed_at=at(2 * SECONDS_PER_HOUR),
        )
        assert collect_tuples(summaries_df, "batch_no", "enriched") == [
            (0, 2),
            (1, 2),
            (2, 1),
        ]
        assert collect_tuples(lake.events.read(), "event_id", "hour") == [
            (event_id, "14") for event_id in "aabbc"
        ]


def test_backfill_raises_on_missing_partial_aggregates(spark, lake, monkeypatch):
    monkeypatch.setattr(lake.partials, "append", lambda df: None)
    with pytest.raises(RuntimeError, match="the lake holds"):
        ingest.backfill(capture(spark, [make_change_payload("a")]), lake)


def test_redrive_writes_each_recovered_event_once(spark, lake):
    timestamp_ms = json.loads(make_change_payload("a"))["timestamp"] * 1000
    payloads = [
        make_change_payload("a"),
        *(make_change_payload(event_id, timestamp=timestamp_ms) for event_id in "abb"),
        make_change_payload("c", timestamp="soon"),
    ]
    ingest.load_records(
        frame(
            spark,
            "raw_changes",
            (record(seq, 1, payload) for seq, payload in enumerate(payloads)),
        ),
        lake,
    )

    assert collect_tuples(ingest.redrive(lake), "event_id", "seq", "event_time") == [
        ("b", 2, NOON)
    ]
    assert ingest.redrive(lake).isEmpty()
    assert collect_tuples(lake.events.read(), "event_id") == [("a",), ("b",)]
    assert collect_tuples(lake.rollup(), "event_count") == [(2,)]
    assert collect_tuples(lake.quarantine.read(), "payload") == [(payloads[-1],)]
