"""Tests for WARC archive content, determinism and commit behavior. Pages and corrupt data are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from random import Random

import pytest
from pyspark.errors import PythonException

from millrace.llm import warc
from millrace.storage.files import FileSystem
from tests.llm.support import generate_prose
from tests.support import collect_dicts, frame, collect_tuples

LAYOUT = warc.ArchiveLayout(file_bytes=6000, min_shards=4)


def pages(spark, rows):
    row_dicts = (
        dict(zip(("page_id", "url", "html"), row, strict=True)) | {"text": "mine"}
        for row in rows
    )
    return frame(
        spark,
        "page_id long, url string, html string, text string, place int",
        row_dicts,
    )


def crawl():
    rng = Random(1)
    bodies = [
        f"<p>{generate_prose(rng, rng.randint(1, 20))}\r\n\r\nWARC/1.1\r\n</p>"
        for _ in range(60)
    ]
    bodies += ["é" * 500, "é" * 499 + "e", "", None]
    page_ids = rng.sample(range(-100, 10**6), 200)
    return [(i, f"https://a.example/{i}", rng.choice(bodies)) for i in page_ids] + [
        (7 << 60, None, generate_prose(rng, 9000))
    ]


def members(content):
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def archives(archive_dir):
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_pages_round_trip_and_revisit_records_refer_to_max_page_id(spark, tmp_path):
    rows = crawl()
    archive_dir = str(tmp_path / "my 100% archive")
    warc.write_archives(pages(spark, rows), archive_dir, LAYOUT)
    records_df = warc.read_archives(spark, archive_dir)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_id = (
            max(i for i, _, other_html in rows if other_html == html)
            if len(payload) >= 1000
            else page_id
        )
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert collect_tuples(records_df, *records_df.columns[:5]) == sorted(expected)
    assert collect_tuples(warc.restore_pages(records_df)) == sorted(
        (i, url, html or "") for i, url, html in rows
    )


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    rows = crawl()
    manifest = collect_dicts(
        warc.write_archives(
            pages(spark, rows).coalesce(1), str(tmp_path / "one"), LAYOUT
        )
    )
    warc.write_archives(
        pages(spark, rows[::-1]).repartition(7), str(tmp_path / "other"), LAYOUT
    )
    files = archives(tmp_path / "one")
    assert files == archives(tmp_path / "other")
    assert (
        len({name.split("-")[1] for name in files}) == 4 < len(files) == len(manifest)
    )
    for entry in manifest:
        content = files[entry["file"]]
        assert (entry["bytes"], entry["sha256"]) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        assert entry["bytes"] <= LAYOUT.file_bytes or entry["records"] == 1

    parsed_headers = []
    for record in (record for content in files.values() for record in members(content)):
        header, block = re.fullmatch(
            rb"WARC/1\.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", record, re.DOTALL
        ).groups()
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
        assert int(fields["Content-Length"]) == len(block)
        assert (
            fields["WARC-Block-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        )
        parsed_headers.append(fields)
    assert len({fields["WARC-Record-ID"] for fields in parsed_headers}) == len(
        parsed_headers
    )
    written_page_ids = [
        int(fields["WARC-Page-ID"])
        for fields in parsed_headers
        if fields["WARC-Type"] != "warcinfo"
    ]
    assert written_page_ids == sorted(page_id for page_id, _, _ in rows)


def test_writes_one_record_per_edge_case_row(spark, tmp_path):
    large_html = "x" * 1000
    rows = [
        (1, "u", large_html),
        (1, "u", large_html),
        (None, "u", large_html),
        (None, None, None),
        (2, "a b\r\nX: é", "small"),
    ]
    warc.write_archives(pages(spark, rows), str(tmp_path / "odd"))
    records_df = warc.read_archives(spark, str(tmp_path / "odd"))
    assert collect_tuples(records_df, "page_id", "record_type", "refers_to", "url") == [
        (None, "response", None, None),
        (None, "revisit", 1, "u"),
        (1, "response", None, "u"),
        (1, "revisit", 1, "u"),
        (2, "response", None, "a%20b%0D%0AX:%20%C3%A9"),
    ]
    assert warc.restore_pages(records_df).count() == 5
    assert warc.write_archives(pages(spark, []), str(tmp_path / "none")).isEmpty()
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def test_write_can_be_retried_only_before_manifest_is_committed(
    spark, tmp_path, monkeypatch
):
    pages_df = pages(spark, crawl())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "move", lambda *_: 1 / 0)
        warc.write_archives(pages_df, str(tmp_path), LAYOUT)
    uncommitted_files = archives(tmp_path)
    assert uncommitted_files and not (tmp_path / "manifest").exists()

    warc.write_archives(pages_df, str(tmp_path), LAYOUT)
    assert archives(tmp_path) == uncommitted_files
    assert not list(tmp_path.glob("pages-*.open"))
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path), LAYOUT)


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda records: b"".join(records).replace(b"hello", b"jello"), "is damaged"),
        (lambda records: records[0], "manifest lists 1"),
    ],
)
def test_reading_corrupt_archive_raises(spark, tmp_path, damage, message):
    warc.write_archives(pages(spark, [(1, "u", "hello")]), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(gzip.compress(damage(list(members(file.read_bytes())))))
    with pytest.raises(PythonException, match=message):
        warc.read_archives(spark, str(tmp_path)).collect()
