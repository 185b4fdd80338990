"""Processing of any number of consumer batches in a single query plan.

A single shuffle aggregates each batch into one row. Deduplication, the batch id and the counts are
then computed as expressions on that row. Only oversized batches need a more expensive fallback.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import times
from millrace.functions.columns import evaluate_once, named_columns, struct
from millrace.operators import fingerprint
from millrace.operators.enrich import IS_VALID, UNDECODABLE, enrich
from millrace.operators.joins import skew_safe_join
from millrace.operators.measures import measure
from millrace.schemas import (
    BATCH,
    EVENT_CONTENT_COLUMNS,
    LANDING_HOUR,
    RECORD,
    conform_to_schema,
    with_default_source,
)
from millrace.session import materialize

WINDOW_SECONDS = 60

# Size and duration limits for batches created by the library itself.
MAX_RECORDS = 200
MAX_SECONDS = 30

# An event is late if it arrives more than this many seconds after its window's end.
LATE_AFTER_SECONDS = 600

# Batches above this size are split across tasks instead of being aggregated into one row.
MAX_GATHERED_RECORDS = 20_000

# Split only the N largest batches to bound the size of the broadcast metadata. Any other batch is
# aggregated into one row and holds less than 1/N of all records.
_MAX_SPREAD_BATCHES = 1 << 18

BATCH_COUNTS = (
    "received",
    "undecodable",
    "dropped",
    "duplicates",
    "enriched",
    "windows",
)

_BATCH_METADATA_COLUMNS = [*BATCH, "batch_id", "processed_at", *LANDING_HOUR]

_REJECT_COLUMNS = ("arrival_ts", "epoch", "event_time", "data", "payload")


@dataclass(frozen=True)
class Batches:
    """Processed batches. Payloads are parsed once, and all outputs read from one materialized table.

    Each row of `bundles` holds a batch's metadata and counts, plus arrays of its deduplicated `events`
    and its `rejects`. An oversized batch spans multiple rows, one of which is flagged `is_header`.
    """

    bundles: DataFrame
    window_seconds: int

    def summaries(self) -> DataFrame:
        """Return one row per batch with its id, processing time and `BATCH_COUNTS`."""
        return self.bundles.filter("is_header").select(
            *_BATCH_METADATA_COLUMNS, *BATCH_COUNTS
        )

    def events(self) -> DataFrame:
        """Return each batch's valid, deduplicated events with the batch metadata."""
        return self._unpack("events").withColumnRenamed("processed_at", "ingested_at")

    def partials(self) -> DataFrame:
        """Return partial aggregates of the measures per batch, window and wiki."""
        window_start = times.floor("event_time", self.window_seconds)
        deadline = times.shift(window_start, self.window_seconds + LATE_AFTER_SECONDS)
        late_count = f"count_if(arrival_ts > {deadline})"
        return measure(
            self._unpack("events"),
            self.window_seconds,
            per=_BATCH_METADATA_COLUMNS,
            late_count=late_count,
        )

    def rejects(self) -> DataFrame:
        """Return the raw records that failed validation, with their rejection `reason`."""
        return self._unpack("rejects")

    def one_attempt(self, keys: Sequence[str], *, latest: bool) -> Batches:
        """Deduplicate retried batches by `keys`, keeping the first or latest attempt that has events."""
        if set(BATCH) <= set(keys):
            return self
        attempts = self.summaries().filter("enriched > 0").groupBy(*keys)
        selected = attempts.agg(
            *named_columns(
                chosen=f"{'max' if latest else 'min'}({struct(BATCH)})",
                attempts="count(*)",
            )
        )
        retried = materialize(
            selected.filter("attempts > 1").select(
                *named_columns(retried=struct(keys)), "chosen"
            )
        )
        is_superseded = F.expr(
            f"{struct(keys)} = retried AND {struct(BATCH)} != chosen"
        )
        return replace(
            self, bundles=self.bundles.join(retried, is_superseded, "left_anti")
        )

    def _unpack(self, array_column: str) -> DataFrame:
        return self.bundles.selectExpr(
            *_BATCH_METADATA_COLUMNS, f"inline({array_column})"
        )


def process(
    records: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    columns: Sequence[str] = EVENT_CONTENT_COLUMNS,
    *,
    with_rejects: bool = True,
    bounded: bool = False,
) -> Batches:
    """Enrich and validate consumer records, then keep the first valid record per batch and event id.

    Events are projected to `columns`, which must include the event id, time and wiki. Set `bounded` to
    skip the size check when every batch is known to fit in one row, as an envelope does. A batch's
    `processed_at` defaults to its maximum `arrival_ts`, so a replay lands in the same partition.
    """
    records = conform_to_schema(with_default_source(records), RECORD)
    flagged = (
        records.selectExpr("*", "false AS is_large")
        if bounded
        else flag_large_batches(records)
    )
    return _finalize_batches(
        bundle_batches(enrich(flagged), window_seconds, columns, with_rejects),
        window_seconds,
    )


def process_enriched(
    enriched: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> Batches:
    """Process consumer records that are already enriched. See `process`."""
    return _finalize_batches(
        bundle_batches(
            flag_large_batches(enriched),
            window_seconds,
            EVENT_CONTENT_COLUMNS,
            with_rejects=True,
        ),
        window_seconds,
    )


def flag_large_batches(records: DataFrame) -> DataFrame:
    """Add an `is_large` flag marking records whose batch is too large to aggregate into one row."""
    oversized = (
        records.groupBy(*BATCH).count().filter(f"count > {MAX_GATHERED_RECORDS}")
    )
    largest = F.broadcast(
        oversized.orderBy(F.desc("count"), *BATCH).limit(_MAX_SPREAD_BATCHES)
    )
    return records.join(largest, list(BATCH), "left").selectExpr(
        "* EXCEPT (count)", "count IS NOT NULL AS is_large"
    )


def bundle_batches(
    enriched: DataFrame, window_seconds: int, columns: Sequence[str], with_rejects: bool
) -> DataFrame:
    """Aggregate each batch into one row, or one row per event id and per reject if it `is_large`.

    Large batches are deduplicated map-side before the shuffle, regardless of how often an id repeats.
    """
    event_struct = struct(dict.fromkeys(["event_id", "seq", "arrival_ts", *columns]))
    reject_struct = struct(
        ["seq", "reason", *(_REJECT_COLUMNS if with_rejects else ())]
    )
    records = enriched.select(
        *BATCH,
        "is_large",
        "reason",
        *named_columns(
            part=f"if(is_large, if({IS_VALID}, '=' || event_id, string(seq)), NULL)",
            processed_at="coalesce(processed_at, arrival_ts)",
            # A row with a null `seq` is only a placeholder marking that its batch exists.
            is_record="seq IS NOT NULL",
            event=f"if({IS_VALID}, {event_struct}, NULL)",
            reject=f"if({with_rejects} AND NOT ({IS_VALID}) AND seq IS NOT NULL, {reject_struct}, NULL)",
        ),
    )
    valid_expr = "concat(sort_array(collect_list(if(is_large, NULL, event))), array(min(if(is_large, event, NULL))))"
    bundles = records.groupBy(*BATCH, "is_large", "part").agg(
        *named_columns(
            processed_at="max(processed_at)",
            received=f"count_if(reason IS DISTINCT FROM '{UNDECODABLE}')",
            undecodable=f"count_if(is_record AND reason = '{UNDECODABLE}')",
            dropped=f"count_if(reason != '{UNDECODABLE}')",
            valid=f"array_compact({valid_expr})",
            rejects="collect_list(reject)",
        )
    )
    dedup_expr = "filter(valid, (event, place) -> place = 0 OR get(valid, place - 1).event_id != event.event_id)"
    summary_columns = named_columns(
        batch_id=fingerprint.batch_id_from_array("events.event_id"),
        enriched="bigint(size(events))",
        windows=f"bigint(size(array_distinct(transform(events, event -> {_window_key_expr(window_seconds)}))))",
        is_header="true",
    )
    return (
        evaluate_once(bundles, events=dedup_expr)
        .drop("valid", "part")
        .select("*", *summary_columns)
    )


def with_ingestion_time(events: DataFrame, records: DataFrame) -> DataFrame:
    """Add `ingested_at`, the maximum `arrival_ts` of all records in the batch, and its hourly partition columns."""
    batch_times = records.groupBy("batch_no").agg(
        *named_columns(ingested_at="max(arrival_ts)")
    )
    return skew_safe_join(
        events,
        batch_times.select(
            "*", *named_columns(**times.landing_partition_values("ingested_at"))
        ),
        ["batch_no"],
    )


def _finalize_batches(bundles: DataFrame, window_seconds: int) -> Batches:
    materialized = materialize(bundles, partition_by=["is_large"])
    finalized = materialized.filter("NOT is_large").drop("is_large")
    large_bundles = materialized.filter("is_large")
    # Large batches have their own partition directory, so this check runs no job when there are none.
    if not large_bundles.isEmpty():
        finalized = finalized.unionByName(
            _with_batch_totals(large_bundles, window_seconds)
        )
    derived_columns = named_columns(
        duplicates="received - dropped - enriched",
        **times.landing_partition_values("processed_at"),
    )
    return Batches(finalized.select("*", *derived_columns), window_seconds)


def _with_batch_totals(parts: DataFrame, window_seconds: int) -> DataFrame:
    """Join batch-level metadata and counts onto the bundles of large batches, and add one header row per batch."""
    batch_keys = list(BATCH)
    events = parts.selectExpr(*BATCH, "explode(events) AS event")
    sum_exprs = {
        name: f"sum({name})"
        for name in ("received", "undecodable", "dropped", "enriched")
    }
    window_counts = events.groupBy(batch_keys).agg(
        *named_columns(windows=f"count(DISTINCT {_window_key_expr(window_seconds)})")
    )
    totals = materialize(
        parts.groupBy(batch_keys)
        .agg(*named_columns(processed_at="max(processed_at)", **sum_exprs))
        .join(window_counts, batch_keys, "left")
        .join(
            fingerprint.batch_ids_from_rows(events.select(*BATCH, "event.event_id")),
            batch_keys,
            "left",
        )
        .fillna({"windows": 0, "batch_id": fingerprint.EMPTY_BATCH_ID})
    )
    with_totals = parts.select(*BATCH, "events", "rejects").join(
        F.broadcast(totals), batch_keys
    )
    headers = totals.selectExpr("*", "true AS is_header")
    return with_totals.selectExpr("*", "false AS is_header").unionByName(
        headers, allowMissingColumns=True
    )


def _window_key_expr(window_seconds: int) -> str:
    return f"concat({times.slot('event.event_time', window_seconds)}, ' ', event.wiki)"
