"""Tests for payload parsing, type coercion and validation. Malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.operators.enrich import enrich
from millrace.schemas import EVENT_CONTENT_COLUMNS
from tests import model
from tests.support import NOON, make_change_payload, collect_dicts, frame, record


def enriched(spark, payloads, **options):
    records_df = frame(
        spark,
        "raw_changes",
        (record(seq, 1, payload) for seq, payload in enumerate(payloads)),
    )
    return sorted(
        collect_dicts(enrich(records_df, **options)), key=lambda row: row["seq"]
    )


def parse_field_values(spark, field, column, json_literals):
    rows = enriched(spark, [f'{{"{field}": {literal}}}' for literal in json_literals])
    return {
        literal: row[column] for literal, row in zip(json_literals, rows, strict=True)
    }


def test_flattens_edit_payload(spark):
    (row,) = enriched(spark, [make_change_payload("a", namespace=4, minor=True)])
    assert [row[name] for name in (*EVENT_CONTENT_COLUMNS, "reason")] == [
        *("a", NOON, "edit", "enwiki", "en.example", "Weir", "Miller"),
        *(False, True, 4, 40, 65, 25, None),
    ]


def test_bytes_changed_is_null_on_missing_length_or_overflow(spark):
    lengths = [{"new": 5}, {"old": 5}, None, {"old": -2, "new": 2**63 - 1}]
    rows = enriched(
        spark, [make_change_payload("a", length=length) for length in lengths]
    )
    assert [(row["bytes_changed"], row["reason"]) for row in rows] == [(None, None)] * 4


def test_integers_are_parsed_leniently(spark):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "1e3": 1000,
        '" +12 "': 12,
        '"007"': 7,
        "true": 1,
    }
    expected |= {"9223372036854775807": 2**63 - 1, '"-9223372036854775808"': -(2**63)}
    expected |= dict.fromkeys(
        ['"12.7"', '"1e3"', '"\\u000112"', "[]", "1e400", "9.223372036854775808e18"]
    )
    assert (
        parse_field_values(spark, "namespace", "namespace", list(expected)) == expected
    )


def test_boolean_fields_are_coerced_by_truthiness(spark):
    expected = dict.fromkeys(['"false"', '"0"', '" "', "[0]", "0.5", "true"], True)
    expected |= dict.fromkeys(
        ["null", "false", "0", "-0", "0.00", "0e9", '""', "[ ]", "{ }"], False
    )
    assert parse_field_values(spark, "bot", "is_bot", list(expected)) == expected


def test_string_columns_serialize_non_strings_as_compact_json(spark):
    expected = {"999": "999", "1.0": "1.0", "true": "true", "null": None}
    expected |= {'{"b": [1, "x y"], "a": null}': '{"b":[1,"x y"],"a":null}'}
    assert parse_field_values(spark, "title", "title", list(expected)) == expected


def test_timestamps_are_limited_to_years_1_to_9999(spark):
    expected = {
        "0": datetime(1970, 1, 1),
        "-62135596800": datetime.min,
        "-62135596801": None,
    }
    expected |= {
        "253402300799": datetime(9999, 12, 31, 23, 59, 59),
        "253402300800": None,
    }
    assert (
        parse_field_values(spark, "timestamp", "event_time", list(expected)) == expected
    )


def test_millisecond_timestamps_are_opt_in(spark):
    payload = make_change_payload(
        "a", timestamp=json.loads(make_change_payload("a"))["timestamp"] * 1000 + 999
    )
    assert enriched(spark, [payload])[0]["reason"] == "missing/invalid event_time"
    assert enriched(spark, [payload], accept_milliseconds=True)[0]["event_time"] == NOON


def test_reason_reports_first_failed_validation_rule(spark):
    expected = dict.fromkeys(
        [
            None,
            "",
            make_change_payload("a")[:-1],
            make_change_payload("a") + "]",
            "1,2",
            "NaN",
        ],
        "undecodable",
    )
    expected |= dict.fromkeys(
        ["null", "7", f"[{make_change_payload('a')}]"], "not an object"
    )
    expected |= {
        make_change_payload("a", meta="a"): "bad nesting",
        make_change_payload("", length=[1]): "bad nesting",
        make_change_payload("", id=0, timestamp=None): "missing event_id",
        make_change_payload(
            "a", timestamp="soon", wiki=""
        ): "missing/invalid event_time",
        make_change_payload(
            "a", meta={"id": "a"}, wiki="", server_name="en.example"
        ): "missing wiki",
        make_change_payload("", id=5, wiki=None, length=0): None,
    }
    assert [row["reason"] for row in enriched(spark, expected)] == list(
        expected.values()
    )


def test_duplicate_json_keys_use_last_value(spark):
    (row,) = enriched(
        spark,
        [
            make_change_payload("a", id=5)[:-1]
            + ', "meta": 0, "title": null, "user": "Last"}'
        ],
    )
    assert (row["event_id"], row["domain"], row["title"], row["user"]) == (
        "5",
        None,
        None,
        "Last",
    )


_JSON_VALUE_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.text()
    | st.sampled_from([0.0, 2.5, "0", " 7 "]),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["id", "domain", "old", "new"]), children),
    max_leaves=4,
)
_FIELD_NAMES = [
    *json.loads(make_change_payload("a")),
    "id",
    "bot",
    "minor",
    "namespace",
    "server_name",
]


def normalize_event(row):
    """Return the event's column values with nested JSON parsed, as Spark and the model may escape it differently."""
    values = [row[name] for name in (*EVENT_CONTENT_COLUMNS, "reason")]
    parsed_values = [model.parse(value) for value in values]
    return [
        repr(parsed) if isinstance(parsed, list | dict) else raw
        for raw, parsed in zip(values, parsed_values, strict=True)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(
            st.sampled_from(_FIELD_NAMES), _JSON_VALUE_STRATEGY, max_size=4
        ),
        min_size=20,
        max_size=40,
    )
)
def test_arbitrary_field_values_match_reference_model(spark, field_overrides):
    payloads = [make_change_payload("a", **overrides) for overrides in field_overrides]
    for payload, row in zip(payloads, enriched(spark, payloads), strict=True):
        assert normalize_event(row) == normalize_event(model.flatten(payload))
