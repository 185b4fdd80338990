"""Tests for event serialization formats. Malformed lines and records are synthetic."""

from __future__ import annotations

import base64
import json
from datetime import datetime

import pyarrow.parquet as pq
from millrace.plans import delivery
from millrace.schemas import EVENT
from millrace.session import setting
from millrace.sources import envelopes, keyed_log
from millrace.sources.tables import read_table
from tests.support import (
    NOON,
    assert_same_rows,
    make_change_payload,
    collect_dicts,
    make_envelope,
    frame,
    collect_tuples,
)


def make_feed_lines(spark, lines):
    rows = (
        {
            "line_id": line_id,
            "connection_id": connection_id,
            "received_at": NOON,
            "raw_line": raw_line,
        }
        for line_id, (connection_id, raw_line) in enumerate(lines)
    )
    return frame(spark, "feed_lines", rows)


def test_keyed_log_preserves_order_within_each_key(spark, tmp_path):
    payloads = [
        make_change_payload(f"e{n}", wiki="enwiki" if n % 3 else f"w{n % 7}")
        for n in range(900)
    ]
    lines_df = make_feed_lines(
        spark,
        [
            (1, line)
            for payload in payloads
            for line in (f"data: {payload}".encode(), b"")
        ],
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert keyed_log.produce(lines_df, str(tmp_path / "log")) == 900

    rows_by_file = [
        pq.read_table(file).to_pylist()
        for file in sorted(tmp_path.glob("log/*.parquet"))
    ]
    assert all(
        rows == sorted(rows, key=lambda row: (row["key"], row["line_id"]))
        for rows in rows_by_file
    )
    log_entries = sorted(
        (row["key"], row["key_position"], row["line_id"])
        for rows in rows_by_file
        for row in rows
    )
    assert log_entries == sorted(log_entries, key=lambda entry: entry[::2])
    assert sum(any(row["key"] == "enwiki" for row in rows) for rows in rows_by_file) > 1


def test_to_key_value_uses_fallback_keys_and_minifies_json(spark):
    long_comment = 'a "quoted\\" text ' * 20_000
    events = [
        {"wiki": "", "server_name": "h.example"},
        {"wiki": 0},
        {"wiki": 7, "c": long_comment},
    ]
    records_df = frame(
        spark,
        "payload string",
        ({"payload": json.dumps(event, indent=1)} for event in events),
    )
    values_by_key = dict(
        collect_tuples(keyed_log.to_key_value(records_df), "key", "string(value)")
    )
    compact_payloads = [json.dumps(event, separators=(",", ":")) for event in events]
    assert values_by_key == dict(
        zip(["h.example", "unknown", "7"], compact_payloads, strict=True)
    )


def test_decode_skips_undecodable_records_and_preserves_positions(spark):
    wrapped_base64 = base64.encodebytes(make_change_payload("a").encode()).decode()
    encoded_payloads = [None, "", "MQ", "/w==", "eyJh", wrapped_base64, "bnVsbA=="]
    envelope = {
        "invocation_id": 1,
        "records": [None, *({"kinesis": {"data": data}} for data in encoded_payloads)],
    }
    decoded_df = envelopes.decode(
        frame(spark, "batch_envelopes", [envelope, {"invocation_id": 2}])
    )
    assert collect_tuples(decoded_df) == [
        (1, 6, make_change_payload("a")),
        (1, 7, "null"),
    ]


def test_envelopes_are_read_from_json_lines(spark, tmp_path):
    envelope_lines = [
        json.dumps({"Records": make_envelope(0, payloads)["records"]})
        for payloads in (["1", "2"], ["3"])
    ]
    (tmp_path / "calls.json").write_text(
        f"{envelope_lines[0]}\n{{cut\n{envelope_lines[1]}\n"
    )
    envelopes_df = envelopes.read_json(spark, str(tmp_path))
    assert envelopes_df.count() == 3
    assert collect_tuples(envelopes.decode(envelopes_df)) == [
        (1, 0, "1"),
        (1, 1, "2"),
        (3, 0, "3"),
    ]


def test_ndjson_export_round_trips_events(spark, data_dir):
    def to_json_value(value):
        return value.isoformat(" ", "seconds") if isinstance(value, datetime) else value

    actual = []
    for row in collect_dicts(delivery.ndjson_export(spark, data_dir)):
        fields = json.loads(row["json_line"])
        assert row["json_line"] == json.dumps(
            fields, separators=(",", ":"), ensure_ascii=False
        )
        assert list(fields) == list(EVENT)
        assert fields["event_id"] == row["event_id"]
        actual.append(fields | {"dt": row["dt"], "hour": row["hour"]})
    events = collect_dicts(read_table(spark, data_dir, "landed_events"))
    assert_same_rows(
        actual,
        [{name: to_json_value(value) for name, value in row.items()} for row in events],
    )
