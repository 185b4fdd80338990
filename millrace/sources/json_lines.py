"""Read and write enriched events as JSON Lines, the input format of the delivery stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import times
from millrace.functions.columns import evaluate_once, named_columns, quote, struct
from millrace.functions.json import JsonDocument
from millrace.schemas import EVENT, LANDING_HOUR, TIMESTAMP_TYPE, to_ddl

MALFORMED_JSON = "malformed_json"
TYPE_MISMATCH = "type_mismatch"

_LINE_DOCUMENT = JsonDocument("json_line", EVENT)
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_TIMESTAMP_PATTERN = quote(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")


def write(events: DataFrame, path: str) -> None:
    """Write one compact JSON object per event to a new directory, partitioned by landing hour."""
    lines = events.select(
        *LANDING_HOUR, F.to_json(F.expr(struct(EVENT)), _JSON_WRITE_OPTIONS)
    )
    lines.hint("rebalance", *LANDING_HOUR).write.partitionBy(*LANDING_HOUR).text(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write` as `json_line`, `dt` and `hour` columns."""
    lines = spark.read.schema(to_ddl({"json_line": "string"} | LANDING_HOUR)).text(
        path, lineSep="\n"
    )
    # With no input files, Spark cannot discover that `dt` and `hour` are partition columns.
    return (
        lines.fillna("", list(LANDING_HOUR)) if lines.inputFiles() else lines.limit(0)
    )


def to_delivery_lines(lines: DataFrame) -> DataFrame:
    """Convert numbered lines to delivery lines. `arrived_at` is `ingested_at`, falling back to the file's mtime."""
    ingested_at_expr = (
        f"try_cast(get_json_object(line, '$.ingested_at') AS {TIMESTAMP_TYPE})"
    )
    arrived_at_expr = f"coalesce({ingested_at_expr}, written_at)"
    return lines.select(
        "source",
        *named_columns(
            record_id="number", arrived_at=arrived_at_expr, json_line="line"
        ),
    )


def convert(lines: DataFrame) -> DataFrame:
    """Parse each line with the events schema and derive partition columns from its arrival time.

    `error_type` is null on success. `bad_column` is the first column with a type mismatch.
    """
    string_exprs = {
        name: _LINE_DOCUMENT.text(name)
        for name, data_type in EVENT.items()
        if data_type == "string"
    }
    cast_exprs = {
        name: _strict_cast_expr(name, data_type)
        for name, data_type in EVENT.items()
        if data_type != "string"
    }
    mismatch_clauses = " ".join(
        f"WHEN {name} IS NULL AND {_LINE_DOCUMENT.text(name)} IS NOT NULL THEN '{name}'"
        for name in cast_exprs
    )
    error_type_expr = f"""CASE WHEN NOT {_LINE_DOCUMENT.is_object()} THEN '{MALFORMED_JSON}'
        WHEN bad_column IS NOT NULL THEN '{TYPE_MISMATCH}' END"""
    typed_df = evaluate_once(_LINE_DOCUMENT.parse(lines), **cast_exprs)
    return (
        evaluate_once(
            typed_df, **string_exprs, bad_column=f"CASE {mismatch_clauses} END"
        )
        .select(
            "*",
            *named_columns(
                error_type=error_type_expr,
                **times.landing_partition_values("arrived_at"),
            ),
        )
        .drop(*JsonDocument.COLUMNS)
    )


def extract_event_ids(lines: DataFrame) -> DataFrame:
    """Extract `event_id` from each line where it is a string, without validating other fields."""
    document = JsonDocument("json_line")
    with_id_df = document.parse(lines).filter(document.has_type("event_id", "string"))
    return with_id_df.select(*named_columns(event_id=document.text("event_id")))


def _strict_cast_expr(name: str, data_type: str) -> str:
    """Build SQL that casts a JSON field to `data_type`, without the coercions applied to raw events."""
    if data_type == TIMESTAMP_TYPE:
        text_expr = _LINE_DOCUMENT.text(name)
        return f"if({text_expr} RLIKE {_TIMESTAMP_PATTERN}, try_cast({text_expr} AS {TIMESTAMP_TYPE}), NULL)"
    return f"if({_LINE_DOCUMENT.has_type(name, data_type)}, {_LINE_DOCUMENT.cast(name, data_type)}, NULL)"
