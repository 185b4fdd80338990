"""Data lake zones and the idempotent writes that load processed batches into them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.functions import times
from millrace.functions.columns import named_columns, quote
from millrace.operators.batches import BATCH_COUNTS, Batches
from millrace.operators.measures import measure, roll_up
from millrace.schemas import (
    BATCH,
    EVENT,
    LANDING_HOUR,
    PARTIAL,
    RECORD,
    TIMESTAMP_TYPE,
    WINDOW,
)
from millrace.session import materialize, run_concurrently, new_work_dir
from millrace.storage.files import FileSystem
from millrace.storage.retention import RetainedTable
from millrace.storage.table import Table

# Upsert keys: writing a batch replaces any stored batch with the same key.
BATCH_ID_HOUR_KEY = (*LANDING_HOUR, "batch_id")
BATCH_ATTEMPT_KEY = (*BATCH_ID_HOUR_KEY, *BATCH)

RECORD_KEY = (*BATCH, "seq")

_EVENTS_SCHEMA = (
    EVENT | {"batch_id": "string"} | BATCH | {"seq": "bigint"} | LANDING_HOUR
)
_PARTIALS_SCHEMA = (
    PARTIAL | BATCH | {"batches": "bigint", "late_count": "bigint"} | LANDING_HOUR
)
_QUARANTINE_SCHEMA = RECORD | {"reason": "string", "dt": "string"}
_ATTEMPT_SCHEMA = (
    BATCH | {"batch_id": "string", "processed_at": TIMESTAMP_TYPE} | LANDING_HOUR
)
_SUMMARIES_SCHEMA = (
    _ATTEMPT_SCHEMA
    | dict.fromkeys(BATCH_COUNTS, "bigint")
    | {"events_location": "string", "agg_location": "string"}
)

CONVERSION_ERROR_SCHEMA = {
    "record_id": "bigint",
    "error_type": "string",
    "bad_column": "string",
    "dt": "string",
    "json_line": "string",
}


class Lake:
    """The tables under one root directory, which defaults to a new working directory for the job.

    Events and partial aggregates have lineage columns (source batch and stream position) after their
    declared columns. Three small per-batch metadata tables let most writes avoid scanning the zones:
    `summaries` for `land`, `claims` for `land_once`, and `folded` for batches whose partials were merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        events_zone: str = "events",
        partials_zone: str = "agg",
    ) -> None:
        self.spark = spark
        self.root = root = FileSystem(spark, root or new_work_dir(spark, "lake")).root
        self.events = RetainedTable(spark, f"{root}/{events_zone}", _EVENTS_SCHEMA)
        self.partials = Table(
            spark,
            f"{root}/{partials_zone}",
            _PARTIALS_SCHEMA,
            LANDING_HOUR,
            sort_by=WINDOW,
        )
        errors_schema = CONVERSION_ERROR_SCHEMA | {"source": "string"}
        self.errors = Table(
            spark, f"{root}/{events_zone}_errors", errors_schema, ["error_type", "dt"]
        )
        self.quarantine = Table(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA, ["dt"])
        self.summaries = Table(
            spark, f"{root}/batch_summaries", _SUMMARIES_SCHEMA, LANDING_HOUR
        )
        self.claims = Table(
            spark,
            f"{root}/batch_claims",
            _ATTEMPT_SCHEMA | {"landed": "boolean"},
            ["dt"],
        )
        self.folded = Table(
            spark, f"{root}/{partials_zone}_folded", _ATTEMPT_SCHEMA, LANDING_HOUR
        )

    def land(
        self,
        batches: Batches,
        rejected_df: DataFrame | None = None,
        batch_key: Sequence[str] = BATCH_ATTEMPT_KEY,
        zones: Sequence[Table] | None = None,
    ) -> DataFrame:
        """Upsert batches into `zones` (both by default), quarantine `rejected_df`, and return summaries.

        For batches with the same `batch_key`, the last write wins. Summaries are written first and
        used to detect retries. Only a retry scans the zones for rows to replace, which also recovers
        from a failure at any point in the earlier write.
        """
        summaries_df = self._with_locations(batches.summaries())
        latest_attempts, retried_keys_df = run_concurrently(
            self.spark,
            lambda: batches.one_attempt(batch_key, latest=True),
            lambda: self._announce(summaries_df, batch_key),
        )
        is_retry = retried_keys_df is not None

        def write_zone(zone: Table) -> None:
            zone_df = (
                latest_attempts.events()
                if zone is self.events
                else latest_attempts.partials()
            )
            if not is_retry:
                zone.append(zone_df)
            elif zone is self.events:
                zone.replace(retried_keys_df, zone_df)
            else:
                # Partials already merged across batches can no longer be replaced, so skip those batches.
                folded_df = self.folded.read_partitions(retried_keys_df)
                zone.replace(
                    *(
                        df.join(folded_df, list(batch_key), "left_anti")
                        for df in (retried_keys_df, zone_df)
                    )
                )

        write_tasks = [
            partial(write_zone, zone) for zone in zones or (self.events, self.partials)
        ]
        if rejected_df is not None:
            write_tasks.append(
                partial(
                    self.set_aside if is_retry else self.quarantine.append, rejected_df
                )
            )
        run_concurrently(self.spark, *write_tasks)
        return summaries_df

    def land_once(self, batches: Batches) -> None:
        """Insert only missing rows, so the first attempt for a `batch_id` is never overwritten.

        The first attempt claims the batch's landing hour. If it is interrupted, a retry completes the
        write in that same partition.
        """
        claims_df = self.land_missing_events(batches)
        if claims_df.isEmpty():
            return
        # Compute partials from the stored events so the zones stay consistent, whichever attempts wrote them.
        join_keys = list(BATCH_ID_HOUR_KEY)
        pending_df = claims_df.select(*join_keys).join(
            self.folded.read_partitions(claims_df), join_keys, "left_anti"
        )
        events_df = self.events.read_partitions(claims_df).join(
            pending_df, join_keys, "left_semi"
        )
        partials_df = measure(
            events_df, batches.window_seconds, per=[*BATCH_ATTEMPT_KEY, "ingested_at"]
        )
        partials_df = materialize(
            partials_df.withColumnRenamed("ingested_at", "processed_at")
        )
        self.partials.append_missing(partials_df, ["batch_id", *WINDOW])
        self.claims.append(claims_df.selectExpr("*", "true AS landed"))

    def land_missing_events(self, batches: Batches) -> DataFrame:
        """Insert missing events (the first phase of `land_once`) and return the claims of incomplete batches."""
        first_attempts = batches.one_attempt(["batch_id"], latest=False)
        incoming_df = (
            first_attempts.summaries().filter("enriched > 0").select(*_ATTEMPT_SCHEMA)
        )
        self.claims.recover()
        previous_df = self.claims.read().unionByName(
            self.summaries.read().selectExpr(*_ATTEMPT_SCHEMA, "false AS landed")
        )
        attempts_df = previous_df.join(
            incoming_df, "batch_id", "left_semi"
        ).unionByName(incoming_df, allowMissingColumns=True)
        first_attempt_expr = (
            "min(struct(landed IS NULL AS is_new, source, batch_no, processed_at))"
        )
        claims_df = materialize(
            attempts_df.groupBy("batch_id")
            .agg(*named_columns(claim=first_attempt_expr, landed="bool_or(landed)"))
            .filter("landed IS NOT TRUE")
            .select(
                "batch_id",
                "claim.*",
                *named_columns(**times.landing_partition_values("claim.processed_at")),
            )
        )
        if not claims_df.isEmpty():
            self.claims.append(
                claims_df.filter("is_new").selectExpr("*", "false AS landed")
            )
            events_df = (
                first_attempts.events()
                .drop(*BATCH, *LANDING_HOUR, "ingested_at")
                .join(claims_df, "batch_id")
            )
            timestamped_df = events_df.withColumnRenamed("processed_at", "ingested_at")
            self.events.append_missing(timestamped_df, ["batch_id", "event_id"])
        return claims_df

    def set_aside(self, records_df: DataFrame) -> None:
        """Append records to the quarantine table, skipping any that are already there."""
        self.quarantine.append_missing(records_df, RECORD_KEY)

    def rollup(self) -> DataFrame:
        """Return the final measures per window and wiki."""
        return roll_up(self.partials.read())

    def _announce(
        self, summaries_df: DataFrame, batch_key: Sequence[str]
    ) -> DataFrame | None:
        """Write the summaries and return the `batch_key` columns of retried batches, or None if there are none."""
        if self.summaries.exists() or self.claims.exists():
            retried_keys_df = self._tried_before(summaries_df).select(*batch_key)
            if not retried_keys_df.isEmpty():
                self.summaries.append_missing(summaries_df, ["batch_id", *BATCH])
                return retried_keys_df
        self.summaries.append(summaries_df)
        return None

    def _tried_before(self, summaries_df: DataFrame) -> DataFrame:
        # All batches without events share one ID, so identify them by source and batch number.
        name_expr = "if(enriched > 0, batch_id, concat(source, ':', batch_no)) AS name"
        claimed_df = self.claims.read_partitions(summaries_df).select(
            *BATCH_ID_HOUR_KEY
        )
        existing_df = (
            self.summaries.read_partitions(summaries_df)
            .selectExpr(*LANDING_HOUR, name_expr)
            .union(claimed_df)
        )
        return summaries_df.selectExpr("*", name_expr).join(
            existing_df, existing_df.columns, "left_semi"
        )

    def _with_locations(self, summaries_df: DataFrame) -> DataFrame:
        def build_location_expr(zone: Table) -> str:
            return f"if(enriched > 0, concat({quote(zone.path)}, '/dt=', dt, '/hour=', hour), NULL)"

        location_cols = named_columns(
            events_location=build_location_expr(self.events),
            agg_location=build_location_expr(self.partials),
        )
        return summaries_df.select("*", *location_cols)
