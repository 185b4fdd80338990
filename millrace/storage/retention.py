"""Retention for hourly partitions, including tables whose files must not be deleted."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.functions import times
from millrace.functions.columns import named_columns, quote
from millrace.schemas import LANDING_HOUR, Schema
from millrace.session import materialize
from millrace.storage.table import Partition, Table

log = logging.getLogger(__name__)

RETENTION_DAYS = 30

_MANIFEST_SCHEMA = LANDING_HOUR | {"files": "bigint", "size_bytes": "bigint"}


class RetainedTable(Table):
    """A table partitioned by landing hour that exposes only the hours after those in its expiry `manifest`.

    `with_expired` is an unfiltered view of the same directory.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        super().__init__(spark, path, schema, LANDING_HOUR)
        self.manifest = Table(spark, f"{self.path}_expired", _MANIFEST_SCHEMA, ["dt"])

    @property
    def with_expired(self) -> Table:
        return Table(self.spark, self.path, self.schema, LANDING_HOUR)

    def partitions(self) -> list[Partition]:
        last_expired = self._last_expired()
        return [
            partition
            for partition in super().partitions()
            if last_expired is None or partition > last_expired
        ]

    def read_with_origin(
        self, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        return self._retained(super().read_with_origin(partitions))

    def listing(self) -> DataFrame:
        return self._retained(super().listing())

    def expire(
        self,
        as_of: datetime | None,
        retention_days: int = RETENTION_DAYS,
        *,
        delete: bool = False,
    ) -> DataFrame:
        """Add hours that ended at least `retention_days` before `as_of` to the manifest and return their entries.

        With `delete`, also delete the expired partitions written entirely by this instance. All other
        files are left in place, and the manifest tells their owner which partitions to clean up.
        """
        self.recover()
        files_df = super().listing().filter(is_expired(as_of, retention_days))
        expired_df = materialize(
            files_df.groupBy(*LANDING_HOUR).agg(
                *named_columns(files="count(*)", size_bytes="sum(file_bytes)")
            )
        )
        self.manifest.append_missing(expired_df, ["hour"])
        if delete and (
            skipped := [
                partition
                for partition in self.partitions_of(expired_df)
                if not self.delete_own(partition)
            ]
        ):
            log.warning(
                "%d expired hours of %s have files of other runs, which stay",
                len(skipped),
                self.path,
            )
        return expired_df

    def _last_expired(self) -> Partition | None:
        if not self.manifest.exists():
            return None
        return self.manifest.read().selectExpr("max(struct(dt, hour))").first()[0]

    def _retained(self, df: DataFrame) -> DataFrame:
        if (last_expired := self._last_expired()) is None:
            return df
        dt, hour = map(quote, last_expired)
        return df.filter(f"dt > {dt} OR (dt = {dt} AND hour > {hour})")


def is_expired(as_of: datetime | None, retention_days: int = RETENTION_DAYS) -> str:
    """Return a partition filter matching hours that ended at least `retention_days` before `as_of`."""
    cutoff = times.landing_partition_values(
        times.shift(times.literal(as_of), -retention_days * times.DAY)
    )
    return f"(dt < {cutoff['dt']} OR (dt = {cutoff['dt']} AND hour < {cutoff['hour']}))"
