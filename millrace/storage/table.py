"""A partitioned table stored as a directory of plain Parquet files.

Rows are added with Spark's append mode. Only retries and compactions rewrite data, and they rewrite
whole partitions. They avoid Spark's overwrite mode because it deletes the old directory before
the new one is in place, regardless of which writer created it.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.schemas import TIMESTAMP_TYPE, Schema, conform_to_schema, to_ddl
from millrace.session import configure
from millrace.storage.files import FileSystem

# The values of a table's partition columns, which are all strings.
type Partition = tuple[str, ...]

# Spark's directory name for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The fixed schema of Spark's binary file source, which reads `content` only if it is used.
_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


class Table:
    """A Parquet table with a declared schema. Empty partition values are read back as empty strings.

    Files are deleted only if this instance wrote them. If a rewritten partition contained any other
    file, its old contents are archived under `_replaced`, which the library never cleans up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Iterable[str],
        sort_by: Iterable[str] = (),
    ) -> None:
        self.spark = configure(spark)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        # Store timestamps as UTC instants because Spark cannot skip row groups on timestamps without a time zone.
        self.stored_schema = {
            name: dtype.replace(TIMESTAMP_TYPE, "timestamp_ltz")
            for name, dtype in schema.items()
        }
        self._fs = FileSystem(spark, path)
        self.path = self._fs.root
        self._any_partition = "/".join(f"{name}=*" for name in self.partition_by)
        self._own_prefix = f"part-{secrets.token_hex(8)}"

    def exists(self) -> bool:
        return self._fs.exists(self.path)

    def partitions(self) -> list[Partition]:
        """List the partitions that have a directory."""
        return [
            self.partition_at(directory)
            for directory in self._fs.find(f"{self.path}/{self._any_partition}")
        ]

    def partition_at(self, directory: str) -> Partition:
        values = (
            segment.partition("=")[2]
            for segment in directory.split("/")[-len(self.partition_by) :]
        )
        return tuple(
            "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
            for value in values
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any other directory."""
        return self.read_with_origin(partitions).select(*self.schema)

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions that occur in `partitions_df`, relisting files if one is swapped concurrently."""
        if not self.exists():
            return self.read([])
        partitions = self.partitions_of(partitions_df)
        while True:
            stats_before = self._measure(partitions)
            self.recover()
            df = self.read(partitions)
            if self._measure(partitions) == stats_before:
                return df

    def read_with_origin(
        self, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Like `read`, but add each row's source `file` and its index in that file as `file_row`."""
        output_schema = self.schema | {"file": "string", "file_row": "bigint"}
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{self._name(p)}" for p in partitions]
        )
        if not (paths := list(filter(self._fs.exists, paths))):
            return self._no_rows(output_schema)
        df = (
            self.spark.read.schema(to_ddl(self.stored_schema))
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return self._conform(df, output_schema, "_metadata.row_index AS file_row")

    def listing(self) -> DataFrame:
        """List every data `file` with its `file_bytes` and partition values, without opening any file."""
        partition_schema = dict.fromkeys(self.partition_by, "string")
        output_schema = partition_schema | {"file": "string", "file_bytes": "bigint"}
        if self.exists():
            files_df = (
                self.spark.read.format("binaryFile")
                .schema(to_ddl(_BINARY_FILE_SCHEMA | partition_schema))
                .load(self.path)
            )
            # Spark needs at least one file to discover the partition columns.
            if not files_df.select("length").isEmpty():
                return self._conform(files_df, output_schema, "length AS file_bytes")
        return self._no_rows(output_schema)

    def append(self, df: DataFrame) -> None:
        """Append rows. Missing columns become null and extra ones are dropped."""
        self._write(self.in_file_layout(df), self.path)

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the rows whose key is not yet in their partition. Safe for retrying an interrupted append."""
        key_cols = [*self.partition_by, *key_cols]
        self.append(
            df.join(self.read_partitions(df).select(*key_cols), key_cols, "left_anti")
        )

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows that match a row of `keys_df`, which must include the partition columns."""
        self._rewrite_all(
            self._holding(keys_df),
            lambda df: df.join(keys_df, keys_df.columns, "left_anti"),
        )

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching `keys_df` and append `df`. Only partitions with a match are rewritten."""
        if not (matched_partitions := self._holding(keys_df)):
            self.append(df)
            return
        is_rewritten = F.array(*self.partition_by).isin(
            [F.lit(list(partition)) for partition in matched_partitions]
        )

        def replace_matching_rows(existing_df: DataFrame) -> DataFrame:
            unmatched_df = existing_df.join(
                keys_df, keys_df.columns, "left_anti"
            ).select(*self.schema)
            return unmatched_df.union(
                conform_to_schema(df.filter(is_rewritten), self.schema)
            )

        self._rewrite_all(matched_partitions, replace_matching_rows)
        self.append(df.filter(~is_rewritten))

    def overwrite(
        self, df: DataFrame, partitions: Sequence[Partition] | None = None
    ) -> None:
        """Overwrite the given partitions with `df`. Defaults to the partitions present in `df`."""
        self._rewrite_all(
            self.partitions_of(df) if partitions is None else partitions, lambda _: df
        )

    def rewrite(
        self,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> list[Partition]:
        """Replace partitions with `transform(read_with_origin(partitions))`, written as one file per task.

        Partitions modified concurrently by another writer are skipped and returned as conflicts.
        """
        if not partitions:
            return []
        self.recover()
        stats_before = self._measure(partitions)
        rewrite_id = secrets.token_hex(16)
        staging_dir = f"{self.path}/_staging/{rewrite_id}"
        self._write(transform(self.read_with_origin(partitions)), f"{staging_dir}/new")
        conflicts = [
            self.partition_at(name)
            for name, stats in stats_before.items()
            if not self._exchange(staging_dir, name, stats)
        ]
        if not self._is_own(f"{staging_dir}/old/{self._any_partition}"):
            self._fs.move(f"{staging_dir}/old", f"{self.path}/_replaced/{rewrite_id}")
        self._fs.delete(staging_dir)
        return conflicts

    def recover(self) -> None:
        """Roll back incomplete swaps, restoring any partition that a rewrite moved out but did not replace."""
        for backup_dir in self._fs.find(
            f"{self.path}/_staging/*/old/{self._any_partition}"
        ):
            self._undo(*backup_dir.rsplit("/old/", 1))

    def delete_own(self, partition: Partition) -> bool:
        """Delete a partition if this instance wrote all of its files, and return whether it was deleted."""
        partition_dir = f"{self.path}/{self._name(partition)}"
        if is_owned := self._fs.count(f"{partition_dir}/*") > 0 and self._is_own(
            partition_dir
        ):
            self._fs.delete(partition_dir)
        return is_owned

    def in_file_layout(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions get one file each and large ones are split across several."""
        return conform_to_schema(df, self.schema).hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, output_dir: str) -> None:
        # Give each job its own temporary directory so it cannot commit or clean up another job's files.
        attempt_id = secrets.randbits(31)
        options = {
            "mapreduce.job.application.attempt.id": attempt_id,
            "mapreduce.fileoutputcommitter.cleanup.skipped": True,
            "mapreduce.output.basename": self._own_prefix,
        }
        sorted_df = conform_to_schema(df, self.stored_schema).sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )
        sorted_df.write.options(**options).parquet(
            output_dir, "append", self.partition_by, compression="snappy"
        )
        self._fs.delete(f"{output_dir}/_temporary/{attempt_id}")

    def _holding(self, keys_df: DataFrame) -> list[Partition]:
        if not self.exists():
            return []
        return self.partitions_of(
            self.read_partitions(keys_df).join(keys_df, keys_df.columns, "left_semi")
        )

    def _rewrite_all(
        self,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        if conflicts := self.rewrite(
            partitions, lambda df: self.in_file_layout(transform(df))
        ):
            raise OSError(
                f"another writer changed the partitions {conflicts} of {self.path}; run this again"
            )

    def _exchange(
        self, staging_dir: str, name: str, expected_stats: tuple[int, int]
    ) -> bool:
        live_dir = f"{self.path}/{name}"
        old_dir = f"{staging_dir}/old/{name}"
        new_dir = f"{staging_dir}/new/{name}"
        self._fs.make_folder(new_dir)
        self._fs.try_move(live_dir, old_dir)
        if self._fs.measure(old_dir) == expected_stats and self._fs.try_move(
            new_dir, live_dir
        ):
            return True
        self._undo(staging_dir, name)
        return False

    def _undo(self, staging_dir: str, name: str) -> None:
        """Roll back a partition swap. Safe during a concurrent rewrite, as only one rename of the new directory can succeed."""
        live_dir = f"{self.path}/{name}"
        old_dir = f"{staging_dir}/old/{name}"
        aborted_dir = f"{staging_dir}/void/{name}"
        self._fs.try_move(f"{staging_dir}/new/{name}", aborted_dir)
        if self._fs.exists(aborted_dir) and not self._fs.try_move(old_dir, live_dir):
            # An append has recreated the directory, so restore the files individually.
            for file in self._fs.find(f"{old_dir}/*"):
                self._fs.try_move(file, live_dir + file.removeprefix(old_dir))

    def _measure(self, partitions: Sequence[Partition]) -> dict[str, tuple[int, int]]:
        return {
            name: self._fs.measure(f"{self.path}/{name}")
            for name in map(self._name, partitions)
        }

    def _is_own(self, dir_glob: str) -> bool:
        return self._fs.count(f"{dir_glob}/*") == self._fs.count(
            f"{dir_glob}/{self._own_prefix}-*"
        )

    def _name(self, partition: Partition) -> str:
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return "/".join(
            map(catalog_utils.getPartitionPathString, self.partition_by, partition)
        )

    def _conform(self, df: DataFrame, schema: Schema, *extra_exprs: str) -> DataFrame:
        partition_exprs = (
            f"coalesce({name}, '') AS {name}" for name in self.partition_by
        )
        data_expr = f"* EXCEPT ({', '.join(self.partition_by)})"
        return conform_to_schema(
            df.selectExpr(
                data_expr, *partition_exprs, "_metadata.file_path AS file", *extra_exprs
            ),
            schema,
        )

    def _no_rows(self, schema: Schema) -> DataFrame:
        return conform_to_schema(self.spark.range(1).limit(0).select(), schema)
