"""Streaming consumers that write to a lake. A replayed batch replaces itself, so micro-batches are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import ingest
from millrace.functions.columns import named_columns
from millrace.operators import batches
from millrace.operators.batches import WINDOW_SECONDS
from millrace.operators.dedup import deduplicate_by_key
from millrace.operators.enrich import IS_VALID, enrich
from millrace.operators.measures import MEASURE_INPUT_COLUMNS, roll_up
from millrace.schemas import (
    EVENT,
    LANDING_HOUR,
    RECORD,
    conform_to_schema,
    with_default_source,
)
from millrace.session import materialize, run_concurrently
from millrace.sources import envelopes, json_lines
from millrace.sources.text_files import number_lines
from millrace.storage.files import FileSystem
from millrace.storage.lake import BATCH_ID_HOUR_KEY, Lake
from millrace.streaming.job import MicroBatch, StreamJob


class LakeConsumer(StreamJob):
    """Base class for jobs that write to a lake. By default, `read` returns the lake's rollup."""

    def __init__(self, lake: Lake, window_seconds: int = WINDOW_SECONDS) -> None:
        self.lake, self.folder = lake, lake.root
        self.window_seconds = window_seconds

    def read(self) -> DataFrame:
        return self.lake.rollup()


class EnvelopeConsumer(LakeConsumer):
    """Ingests a stream of batch envelopes. A retry in the same landing hour replaces the earlier attempt."""

    name = "envelopes"

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        ingest.consume(df, self.lake, self.window_seconds)


class EnvelopeInbox(EnvelopeConsumer):
    """Ingests envelopes from JSON Lines files. Every stored row records its source file and line."""

    name = "envelope-json"

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        super().apply(envelopes.parse_envelope_lines(number_lines(df)), micro_batch)

    def read(self) -> DataFrame:
        """Return the input counts and stored row counts for each source file."""
        count_exprs = {
            self.lake.summaries: (
                "1 AS envelopes",
                "received + undecodable AS record_count",
                "enriched",
            ),
            self.lake.quarantine: ("1 AS quarantined",),
            self.lake.events: ("1 AS event_rows",),
            self.lake.partials: ("1 AS partial_rows",),
        }
        counts_df, *other_dfs = (
            table.read().selectExpr("source", *exprs)
            for table, exprs in count_exprs.items()
        )
        for other_df in other_dfs:
            counts_df = counts_df.unionByName(other_df, allowMissingColumns=True)
        return counts_df.fillna(0).groupBy("source").sum().toDF(*counts_df.columns)


class FirstAttemptConsumer(LakeConsumer):
    """Ingests a stream of batch envelopes. A retry adds no duplicates, regardless of the hour it arrives in."""

    name = "first-attempts"

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        processed = ingest.process_envelopes(df, self.window_seconds)
        run_concurrently(
            self.lake.spark,
            lambda: self.lake.land_once(processed),
            lambda: self.lake.set_aside(ingest.get_poison_records(processed)),
        )


class HandOver(LakeConsumer):
    """Writes partial aggregates for a stream of envelopes and exports their events as JSON Lines files."""

    name = "hand-over"

    def __init__(
        self,
        lake: Lake,
        window_seconds: int = WINDOW_SECONDS,
        delivery_dir: str | None = None,
    ) -> None:
        super().__init__(lake, window_seconds)
        self.delivery_dir = delivery_dir or f"{lake.root}/delivery"

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        lake = self.lake
        processed = ingest.process_envelopes(df, self.window_seconds)
        fs = FileSystem(lake.spark, self.delivery_dir)
        run_concurrently(
            lake.spark,
            lambda: lake.land(
                processed,
                ingest.get_poison_records(processed),
                BATCH_ID_HOUR_KEY,
                zones=[lake.partials],
            ),
            lambda: fs.write_once(
                f"step-{micro_batch.number:09d}",
                lambda path: json_lines.write(processed.events(), path),
            ),
        )


class LateDataRollup(LakeConsumer):
    """Writes partial aggregates for a stream of complete batches and counts late-arriving events."""

    name = "partials"

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        processed = batches.process(df, self.window_seconds, MEASURE_INPUT_COLUMNS)
        self.lake.land(processed, processed.rejects(), zones=[self.lake.partials])

    def read(self) -> DataFrame:
        return roll_up(self.lake.partials.read(), late_count="sum(late_count)")


class DeduplicatingConsumer(LakeConsumer):
    """Ingests a stream of records in `seq` order, deduplicating by event ID and quarantining invalid records.

    The state store holds IDs and positions but no events. The cost of a micro-batch therefore scales
    with its size, and an ID remains in state after its event has expired.
    """

    name = "unique-records"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit every record, plus a marker row with null `content` for each previously unseen event ID.

        `dropDuplicates` would keep an arbitrary record for a new ID, so the first one is selected later.
        """
        # After parsing, the raw text is needed only for quarantined records.
        raw_text_cols = {
            name: F.expr(f"if({IS_VALID}, NULL, {name})")
            for name in ("data", "payload")
        }
        records_df = (
            enrich(conform_to_schema(with_default_source(stream_df), RECORD))
            .withColumns(raw_text_cols)
            .selectExpr("struct(*) AS record")
        )
        with_markers_df = records_df.selectExpr(
            "record.event_id",
            "explode(if(record.reason IS NULL, array(record, NULL), array(record))) AS content",
        )
        return with_markers_df.selectExpr("*", "content.seq").dropDuplicates(
            ["event_id", "seq"]
        )

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        # Evaluating `df` updates the state store, which should happen only once per micro-batch.
        processed = batches.process_enriched(
            materialize(self._kept(df)), self.window_seconds
        )
        self.lake.land(processed, processed.rejects())

    def _kept(self, df: DataFrame) -> DataFrame:
        """Return the first valid record for each new event ID, plus all invalid records, in a single pass.

        An ID's valid records are grouped with the row that marks it as new. Each invalid record is its own group.
        """
        is_invalid = "content.reason IS NOT NULL"
        dedup_cols = named_columns(
            is_mark="content IS NULL",
            is_bad=is_invalid,
            bad_seq=f"if({is_invalid}, seq, NULL)",
        )
        deduplicated_df = deduplicate_by_key(
            df.select("*", *dedup_cols),
            ["event_id", "is_bad", "bad_seq"],
            ["is_mark", "seq"],
            is_new="bool_or(is_mark)",
        )
        return deduplicated_df.filter("NOT is_mark AND (is_new OR is_bad)").select(
            "content.*"
        )


class Delivery(LakeConsumer):
    """Loads a stream of delivery lines into the events zone and routes conversion failures to the errors table."""

    name = "delivery"

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        ingest.deliver(df, self.lake, may_be_repeat=micro_batch.may_be_repeat)

    def read(self) -> DataFrame:
        return self.lake.events.read().selectExpr(
            "seq AS record_id", *EVENT, *LANDING_HOUR
        )


class TextDelivery(Delivery):
    """Ingests JSON Lines files, such as those written by `HandOver`."""

    name = "json-lines"

    def apply(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        super().apply(json_lines.to_delivery_lines(number_lines(df)), micro_batch)
