"""Register lake tables and views in the Spark catalog for SQL access."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.dashboards import build_wiki_overview
from millrace.functions.columns import named_columns, quote
from millrace.operators.measures import PARTIAL_AGGREGATES
from millrace.schemas import (
    EVENT,
    LANDING_HOUR,
    PARTIAL,
    TIMESTAMP_TYPE,
    WINDOW,
    to_ddl,
)
from millrace.storage.files import FileSystem
from millrace.storage.lake import Lake
from millrace.storage.table import HIVE_DEFAULT_PARTITION, Partition, Table

EVENTS_TABLE = "events"
PARTIALS_TABLE = "agg_partials"
ROLLUP_VIEW = "edits_per_minute"


def register_lake(lake: Lake, database: str | None = None) -> str:
    """Create or refresh the lake's external tables and rollup view, and return the database name.

    New partitions are registered and expired ones dropped, including changes by other processes, so
    queries list only the partitions they need. The default database name is derived from the lake root.
    """
    database = database or f"lake_{hashlib.sha1(lake.root.encode()).hexdigest()[:12]}"
    spark = lake.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quote(f'{lake.root}/_managed')}"
    )
    _register_table(lake.events, f"`{database}`.{EVENTS_TABLE}", EVENT)
    _register_table(lake.partials, f"`{database}`.{PARTIALS_TABLE}", PARTIAL)
    rollup_sql = _rollup_query(f"`{database}`.{PARTIALS_TABLE}")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{ROLLUP_VIEW} AS {rollup_sql}")
    return database


def query(lake: Lake, sql: str) -> DataFrame:
    """Run SQL against the current state of `events`, `agg_partials` and `edits_per_minute`.

    As usual in Spark, a temporary view shadows a table with the same name.
    """
    catalog = lake.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(register_lake(lake))
    try:
        return lake.spark.sql(sql)
    finally:
        catalog.setCurrentDatabase(previous_database)


def read_current_tables(lake: Lake, *names: str) -> list[DataFrame]:
    """Refresh the lake's catalog entries and return the named tables or views."""
    database = register_lake(lake)
    return [lake.spark.table(f"`{database}`.{name}") for name in names]


def dashboard(spark: SparkSession, lake_dir: str, as_of: datetime | None) -> DataFrame:
    """Run `build_wiki_overview` on a lake's catalog tables. Other jobs may be writing to the lake concurrently."""
    return build_wiki_overview(
        *read_current_tables(Lake(spark, lake_dir), EVENTS_TABLE, ROLLUP_VIEW), as_of
    )


def restore_empty_hours(df: DataFrame) -> DataFrame:
    """Restore empty-string partition values, which Spark's catalog reads as null."""
    return df.fillna("", list(LANDING_HOUR))


def create_rollup_temp_views(partials: DataFrame) -> DataFrame:
    """Register `partials` and their rollup as temporary views, and return the rollup."""
    spark = partials.sparkSession
    partials.createOrReplaceTempView(PARTIALS_TABLE)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {ROLLUP_VIEW} AS {_rollup_query(PARTIALS_TABLE)}"
    )
    return spark.table(ROLLUP_VIEW)


def audit_partitions(spark: SparkSession, database: str) -> DataFrame:
    """Return the row, wiki and file counts and the time range for each partition of a registered lake."""

    def read_zone(table: str, zone: str, time_column: str) -> DataFrame:
        audit_columns = named_columns(
            zone=quote(zone), at=time_column, file="_metadata.file_name"
        )
        return restore_empty_hours(
            spark.table(f"`{database}`.{table}").select(
                *LANDING_HOUR, "wiki", *audit_columns
            )
        )

    return (
        read_zone(EVENTS_TABLE, "events", "event_time")
        .union(read_zone(PARTIALS_TABLE, "agg", "window_start"))
        .groupBy("zone", *LANDING_HOUR, "wiki", "file")
        .agg(
            *named_columns(
                row_count="count(*)", first_time="min(at)", last_time="max(at)"
            )
        )
        .groupBy("zone", *LANDING_HOUR)
        .agg(
            *named_columns(
                row_count="sum(row_count)",
                wikis="count(DISTINCT wiki)",
                first_time=f"cast(min(first_time) AS {TIMESTAMP_TYPE})",
                last_time=f"cast(max(last_time) AS {TIMESTAMP_TYPE})",
                file_count="count(DISTINCT file)",
            )
        )
    )


def _register_table(table: Table, name: str, columns: Iterable[str]) -> None:
    spark = table.spark
    FileSystem(spark, table.path).make_folder(table.path)
    schema = {
        column: table.stored_schema[column]
        for column in (*columns, *table.partition_by)
    }
    spark.sql(
        f"""CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({to_ddl(schema)}) USING parquet
        PARTITIONED BY ({", ".join(table.partition_by)}) LOCATION {quote(table.path)}"""
    )

    def format_partition_spec(partition: Partition) -> str:
        pairs = zip(table.partition_by, partition, strict=True)
        return f"PARTITION ({', '.join(f'{column} = {quote(value or HIVE_DEFAULT_PARTITION)}' for column, value in pairs)})"

    table.recover()
    stored_partitions = set(table.partitions())
    registered_partitions = {
        table.partition_at(row.partition)
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if new_partitions := stored_partitions - registered_partitions:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(format_partition_spec, new_partitions))}"
        )
    if stale_partitions := registered_partitions - stored_partitions:
        # The table is external, so dropping a partition does not delete its files.
        spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(format_partition_spec, stale_partitions))}"
        )
    spark.catalog.refreshTable(name)


def _rollup_query(partials_table: str) -> str:
    group_keys = ", ".join(WINDOW)
    agg_exprs = ", ".join(
        f"{sql} AS {name}" for name, sql in PARTIAL_AGGREGATES.items()
    )
    return (
        f"SELECT {group_keys}, {agg_exprs} FROM {partials_table} GROUP BY {group_keys}"
    )
