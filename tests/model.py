"""Brute-force Python reference implementations of the JSON and graph jobs.

Each public method of `ReferenceModel` is named after a job and returns its expected rows as dicts.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cached_property
from itertools import batched, pairwise

import pyarrow.parquet as pq

from millrace.schemas import EVENT, EVENT_CONTENT_COLUMNS

INVALID_JSON = object()
EPOCH = datetime(1970, 1, 1)
INT64_RANGE = range(-(2**63), 2**63)
EPOCH_SECONDS_RANGE = range(-62135596800, 253402300800)
MALFORMED_REASONS = ("undecodable", "not an object", "bad nesting")
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def parse(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_integer(value):
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?\d+\s*", value, re.ASCII):
        value = int(value)
    if (
        isinstance(value, int | float)
        and abs(value) < 1e30
        and int(value) in INT64_RANGE
    ):
        return int(value)
    return None


def group(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def first_per_key(rows, *keys):
    return [key_rows[0] for key_rows in group(rows, *keys).values()]


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def get_hour_partition(timestamp):
    return {"dt": timestamp.date().isoformat(), "hour": f"{timestamp.hour:02}"}


def flatten(payload, milliseconds=False):
    """Flatten a JSON payload into event columns and a rejection `reason` (None if valid)."""
    document = parse(payload)
    if not isinstance(document, dict):
        return {
            "reason": "undecodable" if document is INVALID_JSON else "not an object"
        }
    fields = defaultdict(
        type(None), {(name,): value for name, value in document.items()}
    )
    for name, value in document.items():
        if isinstance(value, dict):
            fields.update(
                {
                    (name, child_name): child_value
                    for child_name, child_value in value.items()
                }
            )

    def get(path):
        return fields[tuple(path.split("."))]

    string_fields = {
        "event_id": get("meta.id") or get("id"),
        "event_type": get("type"),
        "wiki": get("wiki") or get("meta.domain"),
        "domain": get("meta.domain") or get("server_name"),
        "title": get("title"),
        "user": get("user"),
    }
    row = {name: as_text(value) for name, value in string_fields.items()}
    for path in ("timestamp", "namespace", "length.old", "length.new"):
        row[path.replace(".", "_")] = as_integer(get(path))
    row |= {f"is_{flag}": bool(get(flag)) for flag in ("bot", "minor")}
    row |= dict.fromkeys(["event_time", "window_start", "bytes_changed"])
    if row["timestamp"] is not None:
        seconds = row["timestamp"] // (1000 if milliseconds else 1)
        if seconds in EPOCH_SECONDS_RANGE:
            row["event_time"] = EPOCH + timedelta(seconds=seconds)
            row["window_start"] = row["event_time"].replace(second=0)
    if None not in (row["length_old"], row["length_new"]):
        row["bytes_changed"] = as_integer(row["length_new"] - row["length_old"])
    violations = {
        "bad nesting": any(
            get(n) and not isinstance(get(n), dict) for n in ("meta", "length")
        ),
        "missing event_id": not string_fields["event_id"],
        "missing/invalid event_time": row["event_time"] is None,
        "missing wiki": not string_fields["wiki"],
    }
    return row | {
        "reason": next(
            (reason for reason, failed in violations.items() if failed), None
        )
    }


def compute_measures(events):
    byte_deltas = [event["bytes_changed"] or 0 for event in events]
    type_counts = Counter(event["event_type"] for event in events)
    return {
        "event_count": len(events),
        "edit_count": type_counts["edit"],
        "new_page_count": type_counts["new"],
        "bot_count": sum(event["is_bot"] for event in events),
        "total_bytes_changed": sum(byte_deltas),
        "abs_bytes_changed": sum(map(abs, byte_deltas)),
    }


def rollup(events, **extra_measures):
    return [
        {"window_start": start, "wiki": wiki}
        | compute_measures(window_events)
        | {
            name: sum(map(measure_fn, window_events))
            for name, measure_fn in extra_measures.items()
        }
        for (start, wiki), window_events in group(
            events, "window_start", "wiki"
        ).items()
    ]


def summarize_batch(records, processed_at):
    """Return a batch's record counts, its ID and its valid, deduplicated `events`."""
    reason_counts = Counter(record["reason"] for record in records)
    metadata = {
        "processed_at": processed_at,
        "ingested_at": processed_at,
    } | get_hour_partition(processed_at)
    events = first_per_key(
        (record | metadata for record in records if not record["reason"]), "event_id"
    )
    event_ids = sorted(event["event_id"] for event in events)
    return metadata | {
        "events": events,
        "batch_id": hashlib.sha1("|".join(event_ids).encode()).hexdigest()[:16],
        "received": len(records) - reason_counts["undecodable"],
        "undecodable": reason_counts["undecodable"],
        "dropped": len(records) - reason_counts["undecodable"] - reason_counts[None],
        "duplicates": reason_counts[None] - len(events),
        "enriched": len(events),
        "windows": len(rollup(events)),
    }


def decode_base64(data):
    sanitized = re.sub(r"[^A-Za-z0-9+/=]", "", data or "")
    try:
        return base64.b64decode(sanitized, validate=True).decode()
    except ValueError:
        return None


def convert_delivery_line(line):
    """Parse a delivery line into event columns, reporting failures in `error_type` and `bad_column`."""
    document = parse(line)
    if not isinstance(document, dict):
        return {"error_type": "malformed_json", "bad_column": None}
    row = {
        name: fit(document.get(name), data_type) for name, data_type in EVENT.items()
    }
    bad_column = next(
        (n for n in EVENT if row[n] is None and document.get(n) is not None), None
    )
    return row | {
        "error_type": bad_column and "type_mismatch",
        "bad_column": bad_column,
    }


def fit(value, data_type):
    match data_type, value:
        case ("string", _):
            return as_text(value)
        case ("boolean", bool()):
            return value
        case ("bigint", int()) if not isinstance(value, bool) and value in INT64_RANGE:
            return value
        case ("timestamp_ntz", str()) if re.fullmatch(
            r"\d{4}(-\d\d){2} \d\d(:\d\d){2}", value
        ):
            try:
                return datetime.fromisoformat(value)
            except ValueError:
                return None
    return None


def connected_components(memberships):
    """Group (node, link) pairs into connected components, each a (nodes, links) pair of sets."""
    components = []
    for node, link in memberships:
        overlapping = [
            component
            for component in components
            if node in component[0] or link in component[1]
        ]
        overlapping.sort(key=lambda component: -len(component[1]))
        nodes, links = overlapping[0] if overlapping else (set(), set())
        if not overlapping:
            components.append((nodes, links))
        for other in overlapping[1:]:
            components.remove(other)
            nodes.update(other[0])
            links.update(other[1])
        nodes.add(node)
        links.add(link)
    return components


class ReferenceModel:
    def __init__(self, data_dir):
        self._data_dir = data_dir

    def _table(self, name):
        table = pq.read_table(f"{self._data_dir}/{name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    @cached_property
    def _records(self):
        return [row | flatten(row["payload"]) for row in self._table("raw_changes")]

    @cached_property
    def _valid(self):
        return [record for record in self._records if not record["reason"]]

    @cached_property
    def _batches(self):
        return {
            batch_no: {"batch_no": batch_no}
            | summarize_batch(records, max(r["arrival_ts"] for r in records))
            for (batch_no,), records in group(self._records, "batch_no").items()
        }

    @cached_property
    def _kept(self):
        return [event for batch in self._batches.values() for event in batch["events"]]

    @cached_property
    def _calls(self):
        invocations = []
        for inv in self._table("batch_envelopes"):
            records = []
            for index, element in enumerate(inv.pop("records") or []):
                data = element and element["kinesis"] and element["kinesis"]["data"]
                payload = decode_base64(data)
                record_fields = {
                    "record_index": index,
                    "data": data,
                    "payload": payload,
                }
                records.append(inv | record_fields | flatten(payload))
            invocations.append(
                inv
                | {"records": records}
                | summarize_batch(records, inv["processed_at"])
            )
        return invocations

    @cached_property
    def _lines(self):
        return [
            line
            | convert_delivery_line(line["json_line"])
            | get_hour_partition(line["arrived_at"])
            for line in self._table("delivery_lines")
        ]

    @cached_property
    def _human_changes(self):
        return [
            row
            for row in self._table("landed_events")
            if not row["is_bot"]
            and row["event_type"] in ("edit", "new")
            and None not in (row["user"], row["title"])
        ]

    def sse_parse(self):
        buffers, events = defaultdict(list), []
        for line in self._table("feed_lines"):
            text = line.pop("raw_line").decode(errors="replace")
            if data_match := re.fullmatch(r"data:\s*(.*)", text, re.DOTALL):
                buffers[line["connection_id"]].append(data_match[1])
            elif not text:
                events.append(
                    line
                    | {"payload": "\n".join(buffers.pop(line["connection_id"], []))}
                )
        return [
            event for event in events if parse(event["payload"]) is not INVALID_JSON
        ]

    def take_events(self):
        first_events = select_columns(self.sse_parse()[:1000], "line_id", "payload")
        return [
            {"event_no": event_no} | event
            for event_no, event in enumerate(first_events, start=1)
        ]

    def _keyed(self, rows):
        for row in rows:
            if isinstance(document := parse(row["payload"]), dict):
                key_candidates = [
                    document.get("wiki"),
                    document.get("server_name"),
                    "unknown",
                ]
                yield row, as_text(next(filter(None, key_candidates))), document

    def produce_keyed_records(self):
        positions, records = Counter(), []
        for event, key, document in self._keyed(self.sse_parse()):
            positions[key] += 1
            key_fields = {"partition_key": key, "key_position": positions[key]}
            records.append(
                {"line_id": event["line_id"]} | key_fields | {"record_json": document}
            )
        return records

    def consume_keyed_log(self):
        frames = {event["line_id"]: event for event in self.sse_parse()}
        events = []
        for entry in self.produce_keyed_records():
            frame = frames[entry["line_id"]]
            time_bucket = (frame["received_at"] - EPOCH) // timedelta(seconds=30)
            batch_key = (
                entry["partition_key"],
                (entry["key_position"] - 1) // 200,
                time_bucket,
            )
            events.append(flatten(frame["payload"]) | {"batch": batch_key})
        return rollup(
            first_per_key(
                (event for event in events if not event["reason"]), "batch", "event_id"
            )
        )

    def route_records(self):
        return [
            {"seq": record["seq"], "partition_key": key}
            | {"misrouted": key != record["partition_key"], "record_json": document}
            for record, key, document in self._keyed(self._records)
        ]

    def backfill_batches(self):
        now = max(
            (line["received_at"] for line in self._table("feed_lines")), default=None
        )
        chunks = batched((flatten(event["payload"]) for event in self.sse_parse()), 200)
        rows = [
            {"chunk_no": chunk_no} | summarize_batch(chunk, now)
            for chunk_no, chunk in enumerate(chunks)
        ]
        count_columns = ["received", "dropped", "duplicates", "enriched", "windows"]
        return select_columns(
            rows, "chunk_no", "batch_id", "processed_at", *count_columns
        )

    def envelope_decode(self):
        records = [record for inv in self._calls for record in inv["records"]]
        decoded = [record for record in records if record["reason"] != "undecodable"]
        return select_columns(decoded, "invocation_id", "record_index", "payload")

    def consume_envelopes(self):
        count_columns = [
            "received",
            "undecodable",
            "dropped",
            "duplicates",
            "enriched",
            "windows",
        ]
        return select_columns(
            self._calls, "invocation_id", "batch_id", "dt", "hour", *count_columns
        )

    def poison_quarantine(self):
        def get_quarantine_reason(record):
            if not record["data"]:
                return "no data"
            if record["reason"] in MALFORMED_REASONS:
                return record["reason"]
            if (
                record["timestamp"] is not None
                and record["timestamp"] not in EPOCH_SECONDS_RANGE
            ):
                return "time out of range"
            return None

        classified = [
            r | {"reason": get_quarantine_reason(r)}
            for inv in self._calls
            for r in inv["records"]
        ]
        quarantined = [record for record in classified if record["reason"]]
        return select_columns(
            quarantined,
            "invocation_id",
            "record_index",
            "processed_at",
            "reason",
            "data",
        )

    def idempotent_replay(self):
        return [
            {name: inv[name] for name in ("batch_id", "dt", "hour")}
            | {"event_rows": inv["enriched"], "partial_rows": inv["windows"]}
            | {"partial_events": inv["enriched"]}
            | {
                "abs_bytes_changed": compute_measures(inv["events"])[
                    "abs_bytes_changed"
                ]
            }
            for inv in first_per_key(self._calls, "batch_id")
            if inv["events"]
        ]

    def stream_consume_to_lake(self):
        last_attempts = first_per_key(reversed(self._calls), "dt", "hour", "batch_id")
        return rollup([event for inv in last_attempts for event in inv["events"]])

    def stream_produce_keyed_log(self):
        return self.produce_keyed_records()

    def stream_consume_and_deliver(self):
        events = (event for inv in self._calls for event in inv["events"])
        truncated = (
            event | {"ingested_at": event["ingested_at"].replace(microsecond=0)}
            for event in events
        )
        return select_columns(truncated, *EVENT, "dt", "hour")

    def compact_beside_stream(self):
        partitions = group(
            (inv for inv in first_per_key(self._calls, "batch_id") if inv["events"]),
            "dt",
            "hour",
        )
        rows = []
        for (dt, hour), invocations in partitions.items():
            events = [event for inv in invocations for event in inv["events"]]
            is_closed = (dt, hour) < max(partitions)
            partial_rows = (
                len(rollup(events))
                if is_closed
                else sum(inv["windows"] for inv in invocations)
            )
            rows.append(
                {"dt": dt, "hour": hour, "closed": is_closed, "event_rows": len(events)}
                | {"distinct_ids": len(group(events, "event_id"))}
                | {"partial_rows": partial_rows, "partial_events": len(events)}
            )
        return rows

    def live_lake_dashboards(self):
        rows = []
        for round_no in (1, 2, 3, 4):
            invocations, wikis = self._calls[: -(-round_no * len(self._calls) // 4)], []
            last_attempts = first_per_key(
                reversed(invocations), "dt", "hour", "batch_id"
            )
            now = max((inv["processed_at"] for inv in invocations), default=None)
            for (wiki,), events in group(
                (e for inv in last_attempts for e in inv["events"]), "wiki"
            ).items():
                recent, hour = (
                    [
                        e
                        for e in events
                        if now - e["window_start"] < timedelta(minutes=n)
                    ]
                    for n in (15, 60)
                )
                wikis.append(
                    {
                        "round_no": round_no,
                        "wiki": wiki,
                        "as_of": now,
                        "event_rows": len(events),
                    }
                    | {"recent_events": len(recent), "hour_events": len(hour)}
                    | {"hour_bot_events": sum(event["is_bot"] for event in hour)}
                )
            wikis.sort(key=lambda row: (-row["recent_events"], row["wiki"]))
            rows += [
                row | {"place": n if n <= 10 and row["recent_events"] else None}
                for n, row in enumerate(wikis, 1)
            ]
        return rows

    def coerce_fields(self):
        objects = [
            record
            for record in self._records
            if record["reason"] not in MALFORMED_REASONS[:2]
        ]
        typed_columns = [
            "event_time",
            "is_bot",
            "is_minor",
            "namespace",
            "length_old",
            "length_new",
        ]
        return select_columns(objects, "seq", *typed_columns)

    def _stamped(self):
        return [record | self._batches[record["batch_no"]] for record in self._records]

    def enrich_events(self):
        return select_columns(
            (r for r in self._stamped() if r["reason"] not in MALFORMED_REASONS),
            "seq",
            *EVENT,
        )

    def validate_events(self):
        return select_columns(self._records, "seq", "batch_no", "reason")

    def drop_invalid(self):
        return select_columns(self._valid, "seq", "batch_no", *EVENT_CONTENT_COLUMNS)

    def dedup_in_batch(self):
        return select_columns(self._kept, "batch_no", "seq", *EVENT, "dt", "hour")

    def dedup_across_batches(self):
        output_columns = [
            "event_id",
            "seq",
            "batch_no",
            "event_time",
            "wiki",
            "title",
            "user",
        ]
        return [
            select_columns(copies, *output_columns, "bytes_changed")[0]
            | {"copies": len(copies), "batches": len(group(copies, "batch_no"))}
            for copies in group(self._valid, "event_id").values()
        ]

    def window_partials(self):
        return [
            {"batch_no": batch_no}
            | partial
            | select_columns([batch], "batch_id", "processed_at", "dt", "hour")[0]
            for batch_no, batch in self._batches.items()
            for partial in rollup(batch["events"])
        ]

    def batch_fingerprint(self):
        return select_columns(
            self._batches.values(), "batch_no", "batch_id", "enriched"
        )

    def batch_summary(self):
        count_columns = [
            "received",
            "undecodable",
            "dropped",
            "duplicates",
            "enriched",
            "windows",
        ]
        return select_columns(
            self._batches.values(), "batch_no", "batch_id", "dt", "hour", *count_columns
        )

    def run_totals(self):
        count_columns = ["received", "dropped", "duplicates", "enriched", "windows"]
        totals = {
            name: sum(batch[name] for batch in self._batches.values())
            for name in count_columns
        }
        return [{"batches": len(self._batches)} | totals]

    def redrive_quarantine(self):
        existing_ids = {event["event_id"] for event in self._valid}
        retried = [
            record | flatten(record["payload"], milliseconds=True)
            for record in self._records
            if record["reason"] == "missing/invalid event_time"
            and (record["timestamp"] or 0) >= EPOCH_SECONDS_RANGE.stop
        ]
        recovered = first_per_key(
            (
                r
                for r in retried
                if not r["reason"] and r["event_id"] not in existing_ids
            ),
            "event_id",
        )
        return select_columns(
            recovered,
            "event_id",
            "seq",
            "event_time",
            "wiki",
            "event_type",
            "bytes_changed",
        )

    def feed_to_dashboard(self):
        now = max((record["arrival_ts"] for record in self._records), default=None)
        recent = [
            e for e in self._kept if e["window_start"] > now - timedelta(minutes=15)
        ]
        ranked = sorted(
            (-len(events), wiki) for (wiki,), events in group(recent, "wiki").items()
        )
        return [{"wiki": wiki, "events": -count} for count, wiki in ranked[:10]]

    def late_data_rollup(self):
        def is_late(event):
            return event["arrival_ts"] - event["window_start"] > timedelta(seconds=660)

        return rollup(self._kept, late_count=is_late)

    def stream_dedup_rollup(self):
        return rollup(first_per_key(self._valid, "event_id"))

    def out_of_order_by_key(self):
        rows = []
        for (key,), events in group(self._valid, "partition_key").items():
            timestamps = [event["timestamp"] for event in events]
            lags = [
                max(timestamps[: index + 1]) - timestamp
                for index, timestamp in enumerate(timestamps)
            ]
            rows.append(
                {
                    "partition_key": key,
                    "events": len(timestamps),
                    "behind_events": sum(map(bool, lags)),
                }
                | {
                    "max_behind_s": max(lags),
                    "steps_back": sum(b < a for a, b in pairwise(timestamps)),
                }
            )
        return rows

    def payload_schema_drift(self):
        objects = [
            (r["arrival_ts"], document) for r, _, document in self._keyed(self._records)
        ]
        arrivals_by_field = defaultdict(list)
        for arrival_ts, document in objects:
            parents = {"$": document} | {
                name: document.get(name) for name in ("meta", "length")
            }
            for parent, members in parents.items():
                for name, value in members.items() if isinstance(members, dict) else ():
                    arrivals_by_field[parent, name, JSON_TYPES[type(value)]].append(
                        arrival_ts
                    )
        return [
            {
                "parent": parent,
                "member_name": name,
                "json_type": json_type,
                "record_count": len(arrivals),
            }
            | {"record_share": len(arrivals) / len(objects)}
            | {"first_seen": min(arrivals), "last_seen": max(arrivals)}
            for (parent, name, json_type), arrivals in arrivals_by_field.items()
        ]

    def conform_schema(self):
        objects = [
            line for line in self._lines if line["error_type"] != "malformed_json"
        ]
        return select_columns(objects, "record_id", *EVENT)

    def ndjson_to_parquet(self):
        converted = [line for line in self._lines if not line["error_type"]]
        return select_columns(converted, "record_id", *EVENT, "dt", "hour")

    def deliver_json_to_parquet(self):
        return self.ndjson_to_parquet()

    def conversion_errors(self):
        failed = [line for line in self._lines if line["error_type"]]
        return select_columns(
            failed, "record_id", "error_type", "bad_column", "dt", "json_line"
        )

    def upsert_delivered_events(self):
        def precedence_key(row):
            return [
                (row[name] is not None, row[name]) for name in ("ingested_at", *EVENT)
            ]

        existing = sorted(self._table("landed_events"), key=precedence_key)
        incoming = [
            line for line in self.ndjson_to_parquet() if line["event_id"] is not None
        ]
        outcomes = {
            (False, False): "kept",
            (False, True): "updated",
            (True, True): "inserted",
        }
        output_columns = [
            "event_id",
            "event_time",
            "wiki",
            "title",
            "user",
            "bytes_changed",
            "ingested_at",
        ]
        return [
            select_columns(copies, *output_columns)[0]
            | {"copies": len(copies)}
            | {"outcome": outcomes["record_id" in copies[0], "record_id" in copies[-1]]}
            for copies in group(existing + incoming, "event_id").values()
        ]

    def redelivery_clusters(self):
        pairs = [(event["batch_no"], event["event_id"]) for event in self._kept]
        rows = []
        for batch_numbers, event_ids in connected_components(pairs):
            event_count = sum(
                self._batches[batch_no]["enriched"] for batch_no in batch_numbers
            )
            cluster = {
                "cluster_id": min(batch_numbers),
                "cluster_batches": len(batch_numbers),
            }
            cluster["cluster_overcount"] = event_count - len(event_ids)
            rows += [{"batch_no": batch_no} | cluster for batch_no in batch_numbers]
        return rows

    def coedit_communities(self):
        pairs = {
            (row["user"], (row["wiki"], row["title"])) for row in self._human_changes
        }
        rows = []
        for users, pages in connected_components(pairs):
            community = {"community": min(users), "community_users": len(users)}
            rows += [
                {"user": user} | community | {"community_pages": len(pages)}
                for user in users
            ]
        return rows

    def page_flow_rank(self):
        edges = Counter()
        for rows in group(self._human_changes, "user").values():
            edit_history = sorted(
                {(r["event_time"], r["event_id"], r["wiki"], r["title"]) for r in rows}
            )
            edges.update(
                (a[2:], b[2:]) for a, b in pairwise(edit_history) if a[2:] != b[2:]
            )
        pages = {page for edge in edges for page in edge}
        out_weights = Counter(source for source, _ in edges.elements())
        scores = {page: 1 / len(pages) for page in pages}
        for _ in range(10):
            dangling_mass = sum(
                score for page, score in scores.items() if page not in out_weights
            )
            contributions = {page: dangling_mass / len(pages) for page in pages}
            for (source, target), weight in edges.items():
                contributions[target] += scores[source] * weight / out_weights[source]
            scores = {
                page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
            }
        return [
            {"wiki": wiki, "title": title, "score": s}
            for (wiki, title), s in scores.items()
        ]
