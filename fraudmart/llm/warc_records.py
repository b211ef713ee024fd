"""Serialize and parse WARC 1.1 records, one gzip member each, with content-derived headers."""

from __future__ import annotations

import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_VERSION_LINE = b"WARC/1.1\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS_RE = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Page(NamedTuple):
    """Key identifying a captured page; ``digest`` is any hash of its payload."""

    page_id: int | None
    url: str | None
    digest: bytes

    @property
    def record_id(self) -> str:
        return _make_record_id(f"{self.page_id} {self.url!r} {self.digest.hex()}")

    @property
    def target(self) -> str:
        """The target URI, with spaces and control characters percent-encoded."""
        return _UNSAFE_HEADER_CHARS_RE.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )


class Record(NamedTuple):
    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_digest: str
    refers_to_record: str | None
    payload: bytes | None


def build_warcinfo_record(file_name: str, date: datetime) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{file_name} {_format_warc_date(date)}"),
        "WARC-Date": _format_warc_date(date),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers, b"software: fraudmart\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, original: Page | None, date: datetime
) -> bytes:
    """Build a response record, or a revisit with only the HTTP headers if ``original`` is given."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": _format_warc_date(date),
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": _sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADER_TEMPLATE % len(payload) + _HEADER_TERMINATOR
    if not original:
        return _compress_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": _format_warc_date(date),
    }
    return _compress_record(headers | revisit_headers, http_headers)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield response and revisit records from a decompressed file; raise ``ValueError`` if corrupt."""
    reader = io.BufferedReader(stream, 1 << 20)
    while version := reader.readline():
        if version != _VERSION_LINE:
            raise ValueError(f"a record starts with {version[:20]!r}")
        headers = {}
        while line := reader.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = reader.read(int(headers.get("Content-Length", 0)))
        if (
            _sha1_digest(block) != headers.get("WARC-Block-Digest")
            or reader.read(4) != _HEADER_TERMINATOR
        ):
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is damaged")
        record_type = headers["WARC-Type"]
        if record_type in ("response", "revisit"):
            yield Record(
                headers["WARC-Record-ID"],
                record_type,
                int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
                headers["WARC-Target-URI"],
                headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                headers.get("WARC-Refers-To"),
                (
                    block.partition(_HEADER_TERMINATOR)[2]
                    if record_type == "response"
                    else None
                ),
            )


def _compress_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _sha1_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = (
        _VERSION_LINE
        + header_text.encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, wbits=_GZIP_WBITS)


def _sha1_digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warc_date(date: datetime) -> str:
    return date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
