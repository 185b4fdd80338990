"""Read and write sharded WARC archives. Output is byte-for-byte deterministic for the same input rows.

Executors write through `pyarrow.fs`, so the output folder must be on a file system it supports.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import named_columns
from millrace.llm.documents import to_utf8_bytes
from millrace.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    map_batches,
    store,
    iter_text_blocks,
)
from millrace.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from millrace.operators.joins import skew_safe_join
from millrace.session import scratch_scope
from millrace.storage.files import FileSystem

MANIFEST_SCHEMA = "file string, bytes long, sha256 string, records long, first_page_id long, last_page_id long"
RECORD_SCHEMA = """page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,
    url string, record_id string, refers_to_record string, payload binary, file string"""

# Caps the sample used to compute shard boundaries. Past this limit, shards grow in size instead.
MAX_SHARDS = 1 << 15
_SAMPLES_PER_SHARD = 16
_HEADER_BYTES = 500


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, compression and timestamp settings for WARC output.

    Each task writes one shard of about `shard_bytes` uncompressed, or less if needed to reach
    `min_shards`. It rolls over to a new file whenever a record would push the compressed size past
    `file_bytes`. Payloads under `min_revisit_bytes` are too small to be worth a revisit record.
    """

    file_bytes: int = 256 << 20
    shard_bytes: int = 2 << 30
    min_shards: int = 32
    min_revisit_bytes: int = 1000
    compression_level: int = 6
    date: str = "1970-01-01T00:00:00Z"


def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, sorted by id, and return the manifest.

    Among records with identical payloads, the one with the largest id is written as a response and
    the others as revisit records. Each record is a separate gzip member. Files are renamed once
    complete and are committed when the manifest is renamed into place. A failed run can therefore be
    retried in the same folder; a folder that already has a manifest raises `FileExistsError`.

    Null html is written as an empty payload. Null ids sort first, and ties are broken by a hash of
    the URL and payload. Each duplicate row gets its own record, but only the first can be a revisit
    target. Whitespace and non-ASCII characters in URLs are percent-encoded. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists(f"{fs.root}/manifest"):
        raise FileExistsError(f"{folder} already holds archives")
    rows = pages.select(
        *named_columns(page_id="bigint(page_id)", url="string(url)"),
        to_utf8_bytes("html").alias("text"),
    )
    sort_key = f"""struct(coalesce(page_id, {-(2**63)}L) AS id,
        xxhash64(page_id IS NULL, url IS NULL, url, text) AS tie)"""
    rows = rows.withColumn("place", F.expr(sort_key))
    staging_path = f"{fs.root}/manifest.{uuid.uuid4().hex}.open"
    with scratch_scope(spark):
        content_columns = named_columns(
            size="length(text)",
            content="struct(unhex(sha1(text)) AS a, xxhash64(text) AS b)",
        )
        index = store(rows.select("place", "page_id", "url", *content_columns))
        boundaries = _compute_shard_boundaries(index, layout)
        # Sort each revisit reference just before its pages to avoid a join against the payloads.
        sorted_rows = (
            rows.withColumn("is_page", F.lit(True))
            .unionByName(_find_revisit_targets(index, layout.min_revisit_bytes))
            .withColumn("shard", _shard_id_column(boundaries))
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions("place.id", "place.tie", "is_page")
        )
        root = fs.root
        map_batches(
            sorted_rows,
            lambda batches: _write_shards(batches, root, layout),
            MANIFEST_SCHEMA,
        ).write.json(staging_path)
    fs.move(staging_path, f"{fs.root}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of committed files. File names sort in record order."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder}/manifest", mode="FAILFAST"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream records from the committed files, validating digests and record counts.

    `payload_bytes` and `payload_digest` (a hexadecimal SHA-1) always describe the full payload. A
    revisit record has no `payload`; its `refers_to` is the page id of the response that holds it.
    """
    root = FileSystem(spark, folder).root

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(root, entry["file"], entry["records"])

    manifest = read_manifest(spark, folder)
    return map_batches(
        manifest.repartitionByRange(max(manifest.count(), 1), "file"),
        read_partition,
        RECORD_SCHEMA,
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for each record, resolving revisits to their response payloads."""
    responses = records.filter("record_type = 'response'").select(
        "record_id", "payload"
    )
    pages = records.selectExpr(
        "page_id", "url", "coalesce(refers_to_record, record_id) AS record_id"
    )
    return pages.join(responses, "record_id").selectExpr(
        "page_id", "url", "string(payload) AS html"
    )


def _find_revisit_targets(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the response's `page_id` and `url` for each sort key (`place`) with a duplicated payload."""
    eligible = index.filter(f"size >= {min_bytes}")
    responses = eligible.groupBy("content").agg(
        *named_columns(response="max(struct(place, page_id, url))", copies="count(*)")
    )
    duplicates = skew_safe_join(
        eligible.select("place", "content").distinct(),
        responses.filter("copies > 1"),
        ["content"],
    )
    return duplicates.selectExpr(
        "place", "response.page_id", "response.url", "X'' AS text", "false AS is_page"
    )


def _compute_shard_boundaries(index: DataFrame, layout: ArchiveLayout) -> list[str]:
    """Return the JSON-encoded sort keys that split the records into shards of roughly equal size.

    Spark's range partitioner samples by position, so its boundaries depend on the physical layout of
    the input. This samples deterministically by hash, with probability proportional to record size.
    """
    weight = f"(bigint(size) + {_HEADER_BYTES})"
    total_bytes = index.selectExpr(f"coalesce(sum({weight}), 0)").first()[0]
    num_shards = min(
        max(layout.min_shards, -(-total_bytes // layout.shard_bytes)), MAX_SHARDS
    )
    bytes_per_sample = max(total_bytes // (num_shards * _SAMPLES_PER_SHARD), 1)
    sampled = (
        index.filter(f"pmod(xxhash64(place), {bytes_per_sample}L) < {weight}")
        .select("place")
        .distinct()
    )
    keys = [
        key_json
        for *_, key_json in sorted(
            sampled.selectExpr("place.*", "to_json(place)").collect()
        )
    ]
    return [
        keys[rank]
        for rank in sorted(
            {len(keys) * shard // num_shards for shard in range(num_shards)} - {0}
        )
    ]


def _shard_id_column(boundaries: list[str]) -> Column:
    """Compute a row's shard id by binary search, as the number of boundaries at or before its sort key."""
    boundary_array = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), "array<struct<id: long, tie: long>>"
    )
    strides = F.array(
        *(F.lit(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1))
    )

    def advance(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, acc + stride - 1) <= F.col("place"), acc + stride
        ).otherwise(acc)

    return F.aggregate(strides, F.lit(0), advance)


def _resolve_filesystem(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(root.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch], root: str, layout: ArchiveLayout
) -> Iterator[Columns]:
    rows = (row for block in iter_text_blocks(batches) for row in block.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        writer, part = None, 0
        for page_id, record in _records(shard_rows, layout.date):
            member = _gzip_record(record, layout)
            if writer and writer.size + len(member) > layout.file_bytes:
                yield writer.publish()
                writer, part = None, part + 1
            writer = writer or _ArchiveWriter(
                root, f"pages-{shard:05d}-{part:05d}", layout
            )
            writer.add(page_id, member)
        yield writer.publish()


def _records(rows: Iterable[dict], date: str) -> Iterator[tuple[int | None, bytes]]:
    for _, group in groupby(rows, itemgetter("place")):
        response, copy_index = None, 0
        for row in group:
            capture = Capture(row["page_id"], row["url"], copy_index)
            if not row["is_page"]:
                response = capture
                continue
            yield capture.page_id, build_page_record(
                capture, row["text"], date, None if capture == response else response
            )
            copy_index += 1


def _gzip_record(record: bytes, layout: ArchiveLayout) -> bytes:
    """Compress a record into a gzip member with no timestamp."""
    return zlib.compress(record, layout.compression_level, wbits=16 + zlib.MAX_WBITS)


class _ArchiveWriter:
    """Writer for a single WARC file, staged at a temporary path unique to the task attempt."""

    def __init__(self, root: str, stem: str, layout: ArchiveLayout) -> None:
        self._files, self._folder = _resolve_filesystem(root)
        self._stem, self._layout = stem, layout
        self._pending = f"{self._folder}/{stem}.{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._pending, buffer_size=BLOCK_BYTES
        )
        self._digest = hashlib.sha256()
        self._first_id = self._last_id = None
        self._records = self.size = 0

    def add(self, page_id: int | None, member: bytes) -> None:
        if not self._records:
            self._first_id = page_id
            warcinfo = build_warcinfo_record(
                f"{self._stem} {hashlib.sha1(member).hexdigest()}", self._layout.date
            )
            member = _gzip_record(warcinfo, self._layout) + member
        self._stream.write(member)
        self._digest.update(member)
        self._last_id = page_id
        self._records += 1
        self.size += len(member)

    def publish(self) -> Columns:
        """Rename the file by content hash, so task attempts cannot conflict, and return its manifest row."""
        self._stream.close()
        digest = self._digest.hexdigest()
        name = f"{self._stem}-{digest[:16]}.warc.gz"
        if self._files.get_file_info(f"{self._folder}/{name}").is_file:
            self._files.delete_file(self._pending)
        else:
            self._files.move(self._pending, f"{self._folder}/{name}")
        return {
            "file": [name],
            "bytes": [self.size],
            "sha256": [digest],
            "records": [self._records],
            "first_page_id": [self._first_id],
            "last_page_id": [self._last_id],
        }


def _read_file(root: str, name: str, expected_count: int) -> Iterator[Columns]:
    fs, folder = _resolve_filesystem(root)
    buffered_rows, buffered_bytes, count = [], 0, 0
    with fs.open_input_stream(f"{folder}/{name}", compression="gzip") as stream:
        for count, page in enumerate(
            read_pages(io.BufferedReader(stream, BLOCK_BYTES)), 1
        ):
            buffered_rows.append(page | {"file": name})
            buffered_bytes += page["payload_bytes"] + _HEADER_BYTES
            if buffered_bytes >= BLOCK_BYTES or count == expected_count:
                yield {
                    column: [row[column] for row in buffered_rows]
                    for column in buffered_rows[0]
                }
                buffered_rows, buffered_bytes = [], 0
    if count != expected_count:
        raise ValueError(
            f"{name} has {count} records, but the manifest lists {expected_count}"
        )
