"""Merge-on-read keyed tables, where an update appends only the changed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.columns import named_columns, struct
from millrace.schemas import Schema, conform_to_schema
from millrace.storage.table import Partition, Table

# Number of versions between compactions. Partitions with at least half this many files are compacted.
FOLD_INTERVAL = 32

_VERSION_SCHEMA = {"version": "bigint", "present": "boolean"}


class ChangeLog:
    """A log of versioned rows that resolves to the latest version for each `key` on read.

    A writer that derives version n from the state `before` n is idempotent: a retry appends the same
    rows again, and duplicates are removed on read. `partition` maps the partition column to a SQL
    expression whose value must never change for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        partition: Mapping[str, str] | None = None,
    ) -> None:
        self.schema, self.key = schema, list(key)
        self._partition = partition or {"part": "'all'"}
        stored_schema = (
            schema | _VERSION_SCHEMA | dict.fromkeys(self._partition, "string")
        )
        self.table = Table(spark, path, stored_schema, self._partition, sort_by=key)

    def read(self) -> DataFrame:
        return self.latest(self.table.read())

    def versions(self, partitions: DataFrame | None = None) -> DataFrame:
        """Read all stored row versions, optionally limited to `partitions`. Intended for writers."""
        if partitions is not None:
            return self.table.read_partitions(partitions)
        self.table.recover()
        return self.table.read()

    def latest(self, versions: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current row for each key in `versions`, which may be prefiltered on key columns."""
        filtered_df = (
            versions if before is None else versions.filter(f"version < {before}")
        )
        return self._newest(filtered_df).select(*self.schema)

    def put(
        self, rows: DataFrame, version: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and delete the keys in `removed`. If a key is in both, the upsert takes precedence."""
        changes = conform_to_schema(rows, self.schema).selectExpr(
            "*", "true AS present"
        )
        if removed is not None:
            changes = changes.union(
                conform_to_schema(removed, self.schema).selectExpr("*", "false")
            )
        self.append(changes.selectExpr("*", f"{version}L AS version"))
        if is_compaction_due(version):
            self.fold(before=version)

    def append(self, changes: DataFrame) -> None:
        """Append rows that already have a `version` and a `present` flag (false for tombstones)."""
        self.table.append(changes.select("*", *named_columns(**self._partition)))

    def fold(self, before: int) -> None:
        """Compact partitions with many files, dropping rows superseded or deleted prior to version `before`."""

        def compact_versions(df: DataFrame) -> DataFrame:
            df = df.select(*self.table.schema)
            snapshot = self._newest(df.filter(f"version < {before}"))
            return self.table.in_file_layout(
                snapshot.unionByName(df.filter(f"version >= {before}"))
            )

        self.table.rewrite(find_partitions_to_compact(self.table), compact_versions)

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_struct = struct(
            name for name in self.table.schema if name not in self.key
        )
        latest_df = versions.groupBy(*self.key).agg(
            *named_columns(row=f"max_by({value_struct}, {struct(_VERSION_SCHEMA)})")
        )
        return latest_df.select(*self.key, "row.*").filter("present")


def is_compaction_due(version: int) -> bool:
    return version > 0 and version % FOLD_INTERVAL == 0


def find_partitions_to_compact(table: Table) -> list[Partition]:
    table.recover()
    file_counts = table.listing().groupBy(*table.partition_by).count()
    return table.partitions_of(file_counts.filter(f"2 * count >= {FOLD_INTERVAL}"))
