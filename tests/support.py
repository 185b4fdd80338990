"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import base64
import json
from datetime import datetime, timedelta
from importlib.resources import files

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.schemas import INPUT_TABLES, MEASURES, to_ddl
from tests.model import EPOCH, get_hour_partition

NOON = datetime(2025, 6, 2, 12)

SQL = {
    file.name.removesuffix(".sql"): file.read_text()
    for file in (files("millrace.plans") / "sql").iterdir()
}


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def frame(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from dicts; missing keys become null. `schema` is DDL or an input table name."""
    struct = StructType.fromDDL(
        to_ddl(INPUT_TABLES[schema]) if schema in INPUT_TABLES else schema
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def make_change_payload(event_id: str, seconds: float = 0, **members) -> str:
    """Build the JSON payload of a synthetic edit event timestamped `seconds` after noon."""
    defaults = {
        "meta": {"id": event_id, "domain": "en.example"},
        "timestamp": int((at(seconds) - EPOCH).total_seconds()),
        "wiki": "enwiki",
        "type": "edit",
        "title": "Weir",
        "user": "Miller",
        "length": {"old": 40, "new": 65},
    }
    return json.dumps(defaults | members)


def make_envelope(invocation_id: int, payloads, seconds: float = 0) -> dict:
    records = [
        {"kinesis": {"data": base64.b64encode(payload.encode()).decode()}}
        for payload in payloads
    ]
    return {
        "invocation_id": invocation_id,
        "processed_at": at(seconds),
        "records": records,
    }


def record(seq: int, batch_no: int, payload: str | None, seconds: float = 0) -> dict:
    return {
        "seq": seq,
        "batch_no": batch_no,
        "arrival_ts": at(seconds),
        "payload": payload,
    }


def landed(event_id: str, seconds: float = 0, **overrides) -> dict:
    """Build a synthetic events table row with event and ingestion times `seconds` after noon."""
    defaults = {
        "event_type": "edit",
        "wiki": "enwiki",
        "title": "Weir",
        "user": "Miller",
    }
    time_fields = {
        "event_time": at(seconds),
        "ingested_at": at(seconds),
    } | get_hour_partition(at(seconds))
    return (
        {"event_id": event_id, "is_bot": False, "is_minor": False}
        | defaults
        | time_fields
        | overrides
    )


def make_partial(
    seconds: float, event_count: int, after: float = 0, wiki: str = "enwiki"
) -> dict:
    """Build a partial aggregate for the window starting `seconds` after noon, processed `after` seconds later."""
    processed_at = at(seconds + after)
    batch = {
        "batch_id": processed_at.isoformat(),
        "processed_at": processed_at,
    } | get_hour_partition(processed_at)
    window = {"window_start": at(seconds), "wiki": wiki}
    return window | dict.fromkeys(MEASURES, 0) | {"event_count": event_count} | batch


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows and column order match, ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected)
    sorted_results = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            assert actual_row == {
                name: (
                    pytest.approx(value, rel=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for name, value in expected_row.items()
            }


def _sort_key(values):
    return [(value is not None, value) for value in values]
