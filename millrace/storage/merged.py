"""Tables maintained by incremental merges instead of full rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators.dedup import deduplicate_by_key
from millrace.operators.measures import roll_up
from millrace.schemas import EVENT, MEASURES, TIMESTAMP_TYPE, WINDOW
from millrace.session import materialize, scratch_scope
from millrace.sources import json_lines
from millrace.storage.change_log import ChangeLog


class RollupTable:
    """The final measures per window and wiki, with the first and last load that contributed to each.

    The table is partitioned by window day. A load reads only the affected partitions and
    appends only the changed rows.
    """

    _COLUMNS = (
        WINDOW
        | MEASURES
        | {"first_load": "bigint", "last_load": "bigint", "updated_at": TIMESTAMP_TYPE}
    )
    _DAY = times.day("window_start")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = ChangeLog(
            spark, path, self._COLUMNS, list(WINDOW), {"window_day": self._DAY}
        )

    def load(self, partials_df: DataFrame, load_number: int) -> None:
        """Merge `partials_df`, skipping rows that already include this load. Load numbers must not decrease."""
        with scratch_scope(partials_df.sparkSession):
            load_cols = named_columns(
                first_load=f"{load_number}L", last_load=f"{load_number}L"
            )
            increment_df = materialize(
                roll_up(partials_df, updated_at="max(processed_at)").select(
                    "*", *load_cols
                )
            )
            versions_df = self.log.versions(
                increment_df.select(*named_columns(window_day=self._DAY))
            )
            existing_df = self.log.latest(
                versions_df.join(increment_df, list(WINDOW), "left_semi")
            )
            merged_df = roll_up(
                existing_df.unionByName(increment_df),
                first_load="min(first_load)",
                last_load="max(last_load)",
                updated_at="max(updated_at)",
                is_new=f"count_if(last_load >= {load_number}) = 1",
            )
            self.log.put(merged_df.filter("is_new"), load_number)

    def read(self) -> DataFrame:
        return self.log.read()


class DeduplicatedEventsTable:
    """Events deduplicated by ID. The first occurrence is kept, and duplicates only increment `copies`.

    Each row stores the last `record_id` counted for it as a high-water mark. Lines must therefore be
    merged in arrival order, and any line may be replayed, alone or with new ones. A merge first drops
    lines that were already counted. If any remain, it scans the stored events once and appends
    the changed rows, using `copies` as the version.
    """

    _SCHEMA = EVENT | {
        "copies": "bigint",
        "outcome": "string",
        "last_record_id": "bigint",
        "dt": "string",
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = ChangeLog(
            spark, path, self._SCHEMA, ["event_id"], {"first_day": "dt"}
        )

    def seed(self, events_df: DataFrame) -> None:
        """Initialize the table from landed events, keeping the earliest row for each event ID."""
        deduplicated_df = deduplicate_by_key(
            events_df.select(*EVENT, "dt"),
            ["event_id"],
            ["ingested_at"],
            copies="count(*)",
        )
        self._append(deduplicated_df.selectExpr("*", "'kept' AS outcome"))

    def upsert(self, lines_df: DataFrame) -> None:
        """Merge the delivery lines that convert successfully, have an event ID and have not been counted yet."""
        with scratch_scope(lines_df.sparkSession):
            versions_df = self.log.versions()
            valid_df = json_lines.convert(lines_df).filter(
                "error_type IS NULL AND event_id IS NOT NULL"
            )
            unprocessed_df = materialize(
                valid_df.join(
                    materialize(self._counted(versions_df, lines_df)),
                    "event_id",
                    "left",
                )
                .filter("last_record_id IS NULL OR record_id > last_record_id")
                .select(*EVENT, "dt", "record_id")
            )
            if unprocessed_df.isEmpty():
                return
            existing_df = materialize(
                self.log.latest(
                    versions_df.join(unprocessed_df, "event_id", "left_semi")
                )
            )
            changes_df = deduplicate_by_key(
                unprocessed_df,
                ["event_id"],
                ["record_id"],
                copies="count(*)",
                last_record_id="max(record_id)",
            )
            self._append(self._count_in(existing_df, changes_df))

    def read(self) -> DataFrame:
        return self.log.read().select(*EVENT, "copies", "outcome")

    def _append(self, df: DataFrame) -> None:
        self.log.append(df.selectExpr("*", "copies AS version", "true AS present"))

    def _counted(self, versions_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Return `last_record_id` for each event ID that may have already-counted lines in `lines_df`.

        This high-water mark never decreases, and a value below every incoming `record_id` excludes no
        lines. Filtering those values out lets Parquet statistics skip the seed and all earlier merges.
        A null `record_id` is treated as the earliest.
        """
        earliest_row = lines_df.select("record_id").orderBy("record_id").first()
        processed_df = versions_df.filter("last_record_id IS NOT NULL")
        if earliest_row and earliest_row.record_id is not None:
            processed_df = processed_df.filter(
                f"last_record_id >= {earliest_row.record_id}"
            )
        return processed_df.groupBy("event_id").agg(
            *named_columns(last_record_id="max(last_record_id)")
        )

    def _count_in(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        joined_df = changes_df.alias("delivered").join(
            existing_df.alias("stored"), "event_id", "left"
        )
        is_new = "stored.copies IS NULL"
        event_exprs = {
            name: f"if({is_new}, delivered.{name}, stored.{name})"
            for name in [*EVENT, "dt"]
        }
        metadata_cols = named_columns(
            copies="delivered.copies + coalesce(stored.copies, 0)",
            last_record_id="delivered.last_record_id",
            outcome=f"if({is_new}, 'inserted', 'updated')",
        )
        return joined_df.select(*named_columns(**event_exprs), *metadata_cols)
