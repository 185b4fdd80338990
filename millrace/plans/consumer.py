"""Consumer jobs that process incoming batch envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import ingest
from millrace.functions.columns import named_columns
from millrace.operators.batches import BATCH_COUNTS, WINDOW_SECONDS
from millrace.operators.measures import EVENT_AGGREGATES
from millrace.schemas import LANDING_HOUR
from millrace.sources import envelopes
from millrace.sources.tables import read_table
from millrace.storage.lake import Lake


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode envelopes into JSON record strings, dropping anything that fails to decode."""
    return envelopes.decode(read_table(spark, data_dir, "batch_envelopes"))


def consume_envelopes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Write each envelope's events and partial aggregates, and return per-batch record counts."""
    envelopes_df = read_table(spark, data_dir, "batch_envelopes")
    return ingest.consume(
        envelopes_df, Lake(spark, lake_dir), window_seconds
    ).selectExpr("batch_no AS invocation_id", "batch_id", *LANDING_HOUR, *BATCH_COUNTS)


def poison_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the consumer and return the records it quarantined so that the rest could be ingested."""
    lake = Lake(spark, lake_dir)
    ingest.consume(read_table(spark, data_dir, "batch_envelopes"), lake)
    return lake.quarantine.read().selectExpr(
        "batch_no AS invocation_id",
        "seq AS record_index",
        "processed_at",
        "reason",
        "data",
    )


def idempotent_replay(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Simulate a failure between the events and partials writes, replay, and reconcile the zones."""
    processed = ingest.process_envelopes(read_table(spark, data_dir, "batch_envelopes"))
    lake = Lake(spark, lake_dir)
    lake.land_missing_events(processed)
    lake.land_once(processed)

    batch_keys = ["batch_id", *LANDING_HOUR]
    events = lake.events.read().groupBy(*batch_keys)
    partials = lake.partials.read().groupBy(*batch_keys)
    return (
        events.agg(
            *named_columns(
                event_rows="count(*)",
                abs_bytes_changed=EVENT_AGGREGATES["abs_bytes_changed"],
            )
        )
        .join(
            partials.agg(
                *named_columns(
                    partial_rows="count(*)", partial_events="sum(event_count)"
                )
            ),
            batch_keys,
            "full",
        )
        .select(
            *batch_keys,
            "event_rows",
            "partial_rows",
            "partial_events",
            "abs_bytes_changed",
        )
    )
