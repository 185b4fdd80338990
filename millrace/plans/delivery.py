"""Jobs that export enriched events as JSON lines and convert them back to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import ingest
from millrace.schemas import EVENT, LANDING_HOUR, conform_to_schema
from millrace.session import new_work_dir
from millrace.sources import json_lines
from millrace.sources.tables import read_table
from millrace.storage.lake import CONVERSION_ERROR_SCHEMA, Lake


def ndjson_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write landed events as compact JSON lines, and read the lines back."""
    export_dir = export_dir or new_work_dir(spark, "export")
    json_lines.write(read_table(spark, data_dir, "landed_events"), export_dir)
    return json_lines.read(spark, export_dir).selectExpr(
        "get_json_object(json_line, '$.event_id') AS event_id",
        *LANDING_HOUR,
        "json_line",
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each JSON object to the events schema; missing or incompatible fields become null."""
    converted_df = json_lines.convert(read_table(spark, data_dir, "delivery_lines"))
    well_formed_df = converted_df.filter(
        f"error_type IS DISTINCT FROM '{json_lines.MALFORMED_JSON}'"
    )
    return conform_to_schema(well_formed_df, {"record_id": "bigint"} | EVENT)


def ndjson_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a backlog of JSON lines to Parquet in one delivery, and read the events back."""
    return (
        _build_delivered_lake(spark, data_dir)
        .events.read()
        .selectExpr("seq AS record_id", *EVENT, *LANDING_HOUR)
    )


def conversion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a backlog of JSON lines, and return the records written to the error zone."""
    return (
        _build_delivered_lake(spark, data_dir)
        .errors.read()
        .select(*CONVERSION_ERROR_SCHEMA)
    )


def _build_delivered_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark)
    ingest.deliver(read_table(spark, data_dir, "delivery_lines"), lake)
    return lake
