"""Explicit schema definitions. No reader in the library uses schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Ordered mapping of column names to SQL types.
Schema = dict[str, str]

TIMESTAMP_TYPE = "timestamp_ntz"

# Partition columns, derived from processing time, never event time.
LANDING_HOUR: Schema = {"dt": "string", "hour": "string"}

EVENT: Schema = {
    "event_id": "string",
    "event_time": TIMESTAMP_TYPE,
    "event_type": "string",
    "wiki": "string",
    "domain": "string",
    "title": "string",
    "user": "string",
    "is_bot": "boolean",
    "is_minor": "boolean",
    "namespace": "bigint",
    "length_old": "bigint",
    "length_new": "bigint",
    "bytes_changed": "bigint",
    "ingested_at": TIMESTAMP_TYPE,
}

# Event columns derived from the payload.
EVENT_CONTENT_COLUMNS = [name for name in EVENT if name != "ingested_at"]

WINDOW: Schema = {"window_start": TIMESTAMP_TYPE, "wiki": "string"}

MEASURES: Schema = {
    "event_count": "bigint",
    "edit_count": "bigint",
    "new_page_count": "bigint",
    "bot_count": "bigint",
    "total_bytes_changed": "bigint",
    "abs_bytes_changed": "bigint",
}

PARTIAL: Schema = (
    WINDOW | MEASURES | {"batch_id": "string", "processed_at": TIMESTAMP_TYPE}
)

# Batch numbers are scoped to their source: a text file path, or '' for a table.
BATCH: Schema = {"source": "string", "batch_no": "bigint"}

# A consumer input record. `data` holds the transport-encoded payload, if any.
RECORD: Schema = BATCH | {
    "seq": "bigint",
    "arrival_ts": TIMESTAMP_TYPE,
    "processed_at": TIMESTAMP_TYPE,
    "data": "string",
    "payload": "string",
}

INPUT_TABLES: dict[str, Schema] = {
    "feed_lines": {
        "line_id": "bigint",
        "connection_id": "bigint",
        "received_at": TIMESTAMP_TYPE,
        "raw_line": "binary",
    },
    "raw_changes": {
        "seq": "bigint",
        "batch_no": "bigint",
        "shard": "string",
        "partition_key": "string",
        "arrival_ts": TIMESTAMP_TYPE,
        "payload": "string",
    },
    "batch_envelopes": {
        "invocation_id": "bigint",
        "processed_at": TIMESTAMP_TYPE,
        "records": (
            "array<struct<kinesis: struct<partition_key: string, sequence_number: string,"
            f" arrival_ts: {TIMESTAMP_TYPE}, data: string>>>"
        ),
    },
    "delivery_lines": {
        "record_id": "bigint",
        "arrived_at": TIMESTAMP_TYPE,
        "json_line": "string",
    },
    "landed_events": EVENT | LANDING_HOUR,
    "agg_partials": PARTIAL | LANDING_HOUR,
    "consumer_runs": {
        "run_id": "bigint",
        "consumer": "string",
        "shard": "string",
        "first_seq": "bigint",
        "record_count": "bigint",
        "newest_arrival_ts": TIMESTAMP_TYPE,
        "processed_at": TIMESTAMP_TYPE,
        "duration_ms": "bigint",
        "error_type": "string",
    },
    "lake_objects": {
        "object_key": "string",
        "size_bytes": "bigint",
        "modified_at": TIMESTAMP_TYPE,
    },
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Reorder and cast columns to match `schema`, filling missing columns with null and dropping extras."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"cast({quoted_columns.get(name, 'NULL')} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def with_default_source(df: DataFrame) -> DataFrame:
    """Add an empty `source` column if it is missing, as it is for rows not read from text files."""
    return df if "source" in df.columns else df.selectExpr("*", "'' AS source")
