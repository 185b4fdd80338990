"""Generate small input tables with frequent ties, hot keys, boundary timestamps and malformed records.

All data is synthetic, including the deliberately corrupted JSON, base64 and
UTF-8. Values are drawn from short lists so that collisions are common.
"""

from __future__ import annotations

import base64
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.schemas import INPUT_TABLES, to_ddl
from tests.model import EPOCH, get_hour_partition

START = datetime(2025, 3, 11, 22, 30)

WIKIS = ["enwiki"] * 5 + [
    "dewiki",
    "dewiki",
    "ENWIKI",
    "enwiki ",
    "de.example",
    "\U0001d400",
    "\uff21",
]
USERS = ["Hot"] * 4 + [
    "Ann",
    "ann",
    "Bo",
    "Cy",
    "\u00e9",
    "e\u0301",
    "\U0001d400",
    "\uff21",
    "",
    None,
]
TITLES = ["Main"] * 5 + ["main", "Main ", 'it\'s \\ "${x}"\n', "\u2028", "", None]

LOOSELY_TYPED_VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0.0",
        "0e3",
        "12.7",
        "-12.7",
        "1e2",
        "[]",
        "{}",
        "[0]",
    ),
    *(
        '""',
        '" "',
        '"0"',
        '"false"',
        '"[]"',
        '"null"',
        '" +12\\t"',
        '"12.7"',
        '"1_0"',
        '"\\u000112"',
    ),
    *(
        "9223372036854775808",
        '"-9223372036854775809"',
        '"\\u0661"',
        "1.0",
        '{"b": [1, "b c"], "a": 0}',
    ),
]
EDGE_CASE_TIMESTAMPS = [
    "0",
    "-1",
    "-62135596800",
    "-62135596801",
    "253402300799",
    "253402300800",
]
INVALID_PAYLOADS = [
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[1]",
    "1,2",
    "1] x",
    "{} {}",
    "NaN",
    "{'a': 1}",
]


def write_tables(output_dir: Path, seed: int = 1, *, empty: bool = False) -> None:
    """Write every input table to `output_dir` as Parquet. Requires an active Spark session."""
    generator = TableGenerator(seed)
    for name, schema in INPUT_TABLES.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
        rows = [] if empty else list(getattr(generator, name)())
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )


class TableGenerator(Random):
    def sometimes(self, default, alternatives, probability=0.08):
        return self.choice(alternatives) if self.random() < probability else default

    def json_object(self, members, probability=0.05):
        """Build a JSON object from serialized values, with random missing, duplicate or mistyped fields."""
        pairs = []
        for name, value in members.items():
            copies = self.sometimes(1, [0, 2], probability)
            values = [
                self.choice(LOOSELY_TYPED_VALUES),
                self.sometimes(value, LOOSELY_TYPED_VALUES, probability),
            ]
            pairs += [f'"{name}": {text}' for text in values[2 - copies :]]
        return "{" + ", ".join(pairs) + "}"

    def damaged(self, text):
        return self.sometimes(
            text, [text[:-9], f"{text} x", f" {text}\t", *INVALID_PAYLOADS]
        )

    def payload(self, arrival_ts):
        seconds = int((arrival_ts - EPOCH).total_seconds()) - self.choice(
            [0, 1, 59, 661, 700, 90000, -120]
        )
        timestamp_variants = [
            *EDGE_CASE_TIMESTAMPS,
            f"{seconds}999",
            f"{seconds}000",
            f'"{seconds}"',
            f"{seconds}.9",
        ]
        event_id = self.sometimes(
            f'"e{self.randrange(400)}"', ['"hot"', '"hot"', "7", '"7"'], 0.3
        )
        members = {
            "meta": self.json_object({"id": event_id, "domain": '"de.example"'}),
            "id": self.choice([0, 7, 8]),
            "type": self.choice(['"edit"', '"edit"', '"new"', '"log"', '"Edit"']),
            "namespace": self.randrange(3),
            "title": json.dumps(self.choice(TITLES), ensure_ascii=self.random() < 0.5),
            "timestamp": self.sometimes(seconds, timestamp_variants, 0.15),
            "user": json.dumps(self.choice(USERS)),
            "bot": self.choice(["true", "false"]),
            "minor": self.choice(["true", "false"]),
            "length": self.json_object(
                {"old": self.randrange(99), "new": self.randrange(99)}
            ),
            "server_name": '"host.example"',
            "wiki": self.sometimes(json.dumps(self.choice(WIKIS)), ['""', "null"]),
            "Wiki": '"ignored"',
        }
        return self.damaged(self.json_object(members))

    def feed_lines(self):
        now = START
        pending_lines = {connection_id: [] for connection_id in range(6)}
        line_id = 0
        for step in range(2400):
            connection_id = self.choice([0, 0, 0, *range(1, 2 + step // 600)])
            if not pending_lines[connection_id]:
                pending_lines[connection_id] = self.frame(now)
            now += timedelta(
                seconds=self.sometimes(
                    self.choice([0, 0, 1.5]), [30, 30.000001, 95], 0.01
                )
            )
            line_id += self.choice([1, 2, 10**12])
            line = {
                "line_id": line_id,
                "connection_id": connection_id,
                "received_at": now,
            }
            yield line | {"raw_line": pending_lines[connection_id].pop(0)}

    def frame(self, now):
        payload = self.payload(now).encode()
        payload = self.sometimes(
            payload, [payload.replace(b"ignored", b"\xff\xe2\x82")]
        )
        chunks = self.sometimes(
            [payload], [payload.replace(b", ", b",\n", 2).split(b"\n")], 0.2
        )
        prefixes = [
            b"data:",
            b"data:\t ",
            "data:\u00a0\u2003".encode(),
            b"DATA: ",
            b" data: ",
            b":data: ",
        ]
        data_lines = [self.sometimes(b"data: ", prefixes) + chunk for chunk in chunks]
        return [
            b"event: message",
            *data_lines,
            *self.sometimes([b""], [[], [b"\r"], [b" "], [b"", b""]]),
        ]

    def raw_changes(self):
        for step in range(600):
            arrival_ts = START + timedelta(
                seconds=12 * step + self.choice([0, 0, 0.25])
            )
            yield {
                "seq": step * 10**10 + self.randrange(9),
                "batch_no": self.sometimes(step // 6, [-5], 0.3),
                "shard": self.choice(["a", "a", "A", ""]),
                "partition_key": self.choice(WIKIS),
                "arrival_ts": arrival_ts,
                "payload": self.sometimes(self.payload(arrival_ts), [None], 0.02),
            }

    def batch_envelopes(self):
        records = []
        for step in range(40):
            now = START + timedelta(minutes=4 * step, microseconds=step)
            new_records = [self.element(now) for _ in range(self.randrange(1, 15))]
            retries = [records, records[::-1], records[: len(records) // 2], []]
            records = self.sometimes(new_records, retries, 0.45)
            nullable_records = self.sometimes(records, [None], 0.05)
            yield {
                "invocation_id": step * 10**10,
                "processed_at": now,
                "records": nullable_records,
            }

    def element(self, now):
        payload = self.payload(now).encode()
        data = base64.b64encode(payload).decode()
        line_wrapped = base64.encodebytes(payload).decode()
        invalid_utf8 = base64.b64encode(payload.replace(b"ignored", b"\xff")).decode()
        data = self.sometimes(
            data,
            [None, "", "!", data[:-1], f"*{data} ", line_wrapped, invalid_utf8],
            0.15,
        )
        return self.sometimes(
            {"kinesis": {"arrival_ts": now, "data": data}},
            [None, {"kinesis": None}],
            0.04,
        )

    def event(self):
        step = self.randrange(900)
        ingested_at = START + timedelta(
            seconds=20 * step, microseconds=self.choice([0, 0, 999999])
        )
        ingested_at -= timedelta(days=self.sometimes(0, [1, 30, 31]))
        event_time = START + timedelta(
            minutes=30 * (step // 90), seconds=self.choice([0, 0, 0.5, 59, 60])
        )
        wiki = self.choice(WIKIS)
        length_old, length_new = (
            self.sometimes(self.choice([10, 20, 20, 10, 35]), [None]) for _ in range(2)
        )
        return get_hour_partition(ingested_at) | {
            "event_id": self.sometimes(
                f"e{self.randrange(2500)}", ["hot", "hot", ""], 0.15
            ),
            "event_time": self.sometimes(
                event_time,
                [
                    EPOCH - timedelta(seconds=0.5),
                    event_time + timedelta(days=2),
                    ingested_at,
                ],
                0.2,
            ),
            "event_type": self.sometimes(
                self.choice(["edit"] * 4 + ["new"]), ["log", "Edit", "", None]
            ),
            "wiki": wiki,
            "domain": self.sometimes("de.example", [wiki, "en.example", None], 0.3),
            "title": self.sometimes(
                self.choice(TITLES), [f"p{self.randrange(60)}"], 0.2
            ),
            "user": self.sometimes(
                self.choice(USERS), [f"u{self.randrange(200)}"], 0.25
            ),
            "is_bot": self.random() < 0.2,
            "is_minor": self.random() < 0.3,
            "namespace": self.choice([0, 0, 1, None]),
            "length_old": length_old,
            "length_new": length_new,
            "bytes_changed": (
                None if None in (length_old, length_new) else length_new - length_old
            ),
            "ingested_at": ingested_at,
        }

    def landed_events(self):
        for _ in range(1800):
            event, other = self.event(), self.event()
            yield event
            if self.random() < 0.2:
                yield event | {
                    name: other[name]
                    for name in self.sample(sorted(other), self.randrange(3))
                }
        yield self.event() | {"dt": "2025-03-12", "hour": "1"}
        yield self.event() | {"dt": "2025-03-11 %/=:", "hour": "24"}
        yield self.event() | {"dt": "2025-03-11", "hour": ""}
        yield self.event() | {"dt": "", "hour": "05"}

    def delivery_lines(self):
        timestamp_variants = [
            "2025-02-30 00:00:00",
            "2025-03-11T22:30:00",
            "2025-03-11 22:30:00\n",
            "2025-03-11",
        ]
        timestamp_variants += [
            "0000-01-01 00:00:00",
            "0001-01-01 00:00:00",
            "2025-03-11 23:59:60",
        ]
        for step in range(400):
            event = self.event()
            for name in ("event_time", "ingested_at"):
                event[name] = self.sometimes(
                    event[name].isoformat(" ", "seconds"), timestamp_variants, 0.05
                )
            members = {name: json.dumps(value) for name, value in event.items()}
            yield {
                "record_id": step * 10**10,
                "arrived_at": START + timedelta(seconds=20 * step),
                "json_line": self.sometimes(
                    self.damaged(self.json_object(members, 0.03)), [None], 0.02
                ),
            }

    def agg_partials(self):
        partials = {}
        for _ in range(900):
            event = self.event() | self.sometimes({}, [{"dt": ""}, {"hour": ""}], 0.02)
            key = (
                f"{self.randrange(60):016}",
                event["dt"],
                event["hour"],
                event["wiki"],
            )
            event_time = event["event_time"]
            window_start = self.sometimes(
                event_time.replace(second=0, microsecond=0), [event_time]
            )
            count = self.sometimes(self.randint(1, 3), [0, 40], 0.05)
            partials[key, window_start] = dict(
                zip(("batch_id", "dt", "hour", "wiki"), key, strict=True)
            ) | {
                "window_start": window_start,
                "event_count": count,
                "edit_count": self.randint(0, count),
                "new_page_count": self.randint(0, count),
                "bot_count": self.randint(0, count),
                "total_bytes_changed": self.randint(-9, 9),
                "abs_bytes_changed": self.randint(9, 20),
                "processed_at": event["ingested_at"],
            }
        return partials.values()

    def consumer_runs(self):
        for run_id in range(700):
            now = START + timedelta(
                seconds=self.randrange(0, 7200, 5), microseconds=self.choice([0, 1500])
            )
            lag = timedelta(
                microseconds=self.choice([-1500, 0, 60_000_999, 60_001_000, 90_000_000])
            )
            run = {
                "run_id": run_id,
                "consumer": self.choice(["writer", "writer", "Writer", ""]),
                "shard": self.choice(["a", "b"]),
                "first_seq": self.sometimes(self.randrange(30), [0], 0.3),
                "record_count": self.choice([1, 200, None]),
                "newest_arrival_ts": self.sometimes(now - lag, [None]),
                "processed_at": now,
                "duration_ms": self.choice([5, None]),
                "error_type": self.choice([None, None, "Timeout", "Throttled", ""]),
            }
            yield from [run] * self.sometimes(1, [2, 3])

    def lake_objects(self):
        objects = {}
        for _ in range(300):
            modified_at = START - timedelta(
                days=self.choice([0, 0, 30, 31]), hours=self.randrange(2)
            )
            zone = self.choice(["events", "agg"])
            prefix = "{zone}/dt={dt}/hour={hour}".format(
                zone=zone, **get_hour_partition(modified_at)
            )
            key = f"{prefix}/{self.sometimes(zone, ['agg', 'events'])}-{self.randrange(120):016x}.parquet"
            malformed_keys = [f"{key}\n", f"{key}.tmp", f" {key}", key.upper()]
            malformed_keys += [f"{prefix}/.parquet", f"{prefix}/x/y.parquet"]
            size = self.sometimes(5000, [0, 2**26 - 1, 2**26, 2**28], 0.3)
            objects[self.sometimes(key, malformed_keys, 0.15)] = {
                "size_bytes": size,
                "modified_at": modified_at,
            }
        return [{"object_key": key} | metadata for key, metadata in objects.items()]
