"""Idempotent ingestion jobs. Rerunning a job on the same input leaves the lake unchanged."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from millrace.functions import times
from millrace.functions.columns import named_columns
from millrace.operators import batches
from millrace.operators.batches import (
    MAX_GATHERED_RECORDS,
    MAX_RECORDS,
    WINDOW_SECONDS,
    Batches,
)
from millrace.operators.dedup import deduplicate_by_key
from millrace.operators.enrich import IS_MALFORMED, IS_VALID, enrich
from millrace.operators.ordered import with_row_number
from millrace.operators.ranking import latest
from millrace.schemas import with_default_source
from millrace.session import materialize, run_concurrently, scratch_scope
from millrace.sources import envelopes, json_lines, sse
from millrace.storage.lake import BATCH_ID_HOUR_KEY, BATCH_ATTEMPT_KEY, RECORD_KEY, Lake
from millrace.storage.table import Table

log = logging.getLogger(__name__)

RUN_COUNTS = ("received", "dropped", "duplicates", "enriched", "windows")


def process_envelopes(
    envelope_rows: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> Batches:
    """Process each envelope as one batch."""
    return batches.process(
        envelopes.explode_records(envelope_rows), window_seconds, bounded=True
    )


def consume(
    envelope_rows: DataFrame, lake: Lake, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Write events and partial aggregates from batch envelopes, and return a summary per envelope.

    A retry within the same hour overwrites the earlier attempt. Poison records are quarantined
    while the rest of their envelope is processed. The summaries are also written to the lake.
    """
    processed = process_envelopes(envelope_rows, window_seconds)
    summaries = lake.land(processed, get_poison_records(processed), BATCH_ID_HOUR_KEY)
    log.info(
        "wrote events to %s and partials to %s", lake.events.path, lake.partials.path
    )
    return summaries


def load_records(
    records: DataFrame, lake: Lake, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Ingest complete batches of stream records, quarantine invalid records, and return a summary per batch."""
    processed = batches.process(records, window_seconds)
    return lake.land(processed, processed.rejects())


def backfill(
    lines: DataFrame,
    lake: Lake,
    chunk_size: int = MAX_RECORDS,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Ingest a captured feed in chunks that share one processing time, and return a summary per chunk.

    Raises RuntimeError if the stored partial aggregates do not reconcile with the run totals.
    """
    events = with_row_number(
        sse.parse(lines).drop("connection_id"), [], ["line_id"], "position"
    )
    records = events.selectExpr(
        "position", "line_id AS seq", "received_at AS arrival_ts", "payload"
    )
    return _land_chunks(
        records, lake, chunk_size, processed_at or latest(lines, "received_at")
    )


def load_captures(
    capture_dir: str,
    lake: Lake,
    batch_size: int = MAX_RECORDS,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Like `backfill`, but read a directory of server-sent event text files and batch each separately.

    An event's `source` is its file, and `seq` is its position among that file's payloads.
    The processing time defaults to the latest file modification time.
    """
    lines = sse.read_capture(lake.spark, capture_dir)
    events = with_row_number(
        sse.parse(lines), ["connection_id"], ["line_id"], "position"
    )
    records = events.selectExpr(
        "position",
        "connection_id AS source",
        "position AS seq",
        "received_at AS arrival_ts",
        "payload",
    )
    return _land_chunks(
        records, lake, batch_size, processed_at or latest(lines, "received_at")
    )


def compute_run_totals(summaries: DataFrame) -> DataFrame:
    """Aggregate a run's batch summaries into a single row of totals."""
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in RUN_COUNTS}
    return summaries.agg(*named_columns(batches="count(*)", **sum_exprs))


def deliver(lines: DataFrame, lake: Lake, *, may_be_repeat: bool = True) -> None:
    """Convert JSON lines, appending valid rows to the events table and failures to the errors table.

    If `may_be_repeat` is true, skip lines whose (`source`, `record_id`) key was already written.
    """

    def append_rows(table: Table, df: DataFrame, id_column: str) -> None:
        if may_be_repeat:
            table.append_missing(df, ["source", id_column])
        else:
            table.append(df)

    with scratch_scope(lake.spark):
        converted = materialize(
            json_lines.convert(with_default_source(lines)).selectExpr(
                "* EXCEPT (json_line)",
                "if(error_type IS NULL, NULL, json_line) AS json_line",
            )
        )
        events = converted.filter("error_type IS NULL").withColumnRenamed(
            "record_id", "seq"
        )
        run_concurrently(
            lake.spark,
            lambda: append_rows(lake.events, events, "seq"),
            lambda: append_rows(
                lake.errors, converted.filter("error_type IS NOT NULL"), "record_id"
            ),
        )


def redrive(lake: Lake, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Reprocess and return events quarantined only because their timestamps are in milliseconds.

    Event IDs already in the lake are skipped. Repaired records are removed from quarantine.
    """
    lake.quarantine.recover()
    lake.events.recover()
    quarantined = lake.quarantine.read().drop("reason")
    repaired = materialize(
        enrich(quarantined, accept_milliseconds=True).filter(IS_VALID)
    )
    deduped = deduplicate_by_key(repaired.drop("dt"), ["event_id"], ["seq", "batch_no"])
    # Don't treat rows written by an interrupted redrive as existing, so a retry produces the same batches.
    existing_events = lake.events.read().join(repaired, "event_id", "left_semi")
    existing_ids = (
        existing_events.join(deduped, ["event_id", *RECORD_KEY], "left_anti")
        .select("event_id")
        .distinct()
    )
    recovered = batches.process_enriched(
        materialize(deduped.join(existing_ids, "event_id", "left_anti")), window_seconds
    )
    lake.land(recovered)
    lake.quarantine.remove(repaired.select("dt", *RECORD_KEY))
    return recovered.events()


def get_poison_records(processed: Batches) -> DataFrame:
    """Return rejected records that are unreadable or malformed, rather than just incomplete."""
    poison_reason = f"""CASE WHEN coalesce(data, '') = '' THEN 'no data'
        WHEN {IS_MALFORMED} THEN reason
        WHEN epoch IS NOT NULL AND event_time IS NULL THEN 'time out of range' END"""
    classified_rejects = processed.rejects().selectExpr(
        "* EXCEPT (reason)", f"{poison_reason} AS reason"
    )
    return classified_rejects.filter("reason IS NOT NULL")


def _land_chunks(
    records: DataFrame, lake: Lake, chunk_size: int, processed_at: datetime | None
) -> DataFrame:
    if chunk_size < 1:
        raise ValueError(f"a chunk must hold at least one event, not {chunk_size}")
    batch_columns = named_columns(
        batch_no=f"(position - 1) div {chunk_size}",
        processed_at=times.literal(processed_at),
    )
    chunked = records.select("*", *batch_columns)
    chunks = batches.process(
        chunked, with_rejects=False, bounded=chunk_size <= MAX_GATHERED_RECORDS
    )
    summaries = lake.land(chunks)

    join_keys = list(BATCH_ATTEMPT_KEY)
    uncompacted_summaries = summaries.join(
        lake.folded.read_partitions(summaries), join_keys, "left_anti"
    )
    stored_partials = lake.partials.read_partitions(summaries).join(
        summaries, join_keys, "left_semi"
    )
    totals, expected, actual = run_concurrently(
        lake.spark,
        compute_run_totals(summaries).first,
        compute_run_totals(uncompacted_summaries).select("enriched", "windows").first,
        stored_partials.selectExpr(
            "coalesce(sum(event_count), 0) AS enriched", "count(*) AS windows"
        ).first,
    )
    if actual != expected:
        raise RuntimeError(
            f"the lake holds {actual.asDict()}, but the run made {expected.asDict()}"
        )
    log.info("loaded %s into %s", totals.asDict(), lake.root)
    return summaries
