"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Records require a target URI, so this placeholder represents a null URL.
PLACEHOLDER_URL = "about:invalid"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Identifies a record among those sharing a payload. `copy` is the number of preceding duplicate rows."""

    page_id: int | None
    url: str | None
    copy: int = 0

    @property
    def target(self) -> str:
        return (
            PLACEHOLDER_URL
            if self.url is None
            else quote(self.url, safe=string.punctuation)
        )

    def record_id(self, payload_digest: str) -> str:
        return _make_record_id(
            f"{self.page_id} {self.copy} {payload_digest} {ascii(self.url)}"
        )


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: millrace\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Build a response record, or a revisit record with no payload if `original` already stores it."""
    digest = _digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(headers, http_headers + _BLANK_LINE + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers | revisit_headers, http_headers + _BLANK_LINE)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream. Raise `ValueError` on a corrupt record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        header_lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            header_lines.append(line)
        headers = _parse_headers(header_lines)
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(4) != _BLANK_LINE or _digest(block) != headers.get(
            "warc-block-digest"
        ):
            raise ValueError(f"record {headers.get('warc-record-id')} is damaged")
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["warc-type"] == "response"
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
    payload_size = int(
        _parse_headers(http_headers.split(b"\r\n")[1:])["content-length"]
    )
    if is_response and (len(payload), hashlib.sha1(payload).digest()) != (
        payload_size,
        digest,
    ):
        raise ValueError(
            f"the payload of record {headers['warc-record-id']} is damaged"
        )
    page_id = headers.get("warc-page-id")
    refers_to = headers.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "payload_bytes": payload_size,
        "payload_digest": digest.hex(),
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "url": (
            None
            if headers["warc-target-uri"] == PLACEHOLDER_URL
            else headers["warc-target-uri"]
        ),
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload if is_response else None,
    }


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
