"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())

# ``fields`` holds the HTTP headers of a request or response, or the body of a metadata record.
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_line": pa.string(),
        "fields": _FIELDS_TYPE,
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_READ_BYTES = 1 << 20
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20<>\x7f]")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def build_capture_records(
    page_id: int | None,
    url: str,
    payload: bytes,
    sha1: bytes,
    original_page_id: int | None,
    original_url: str | None,
    date: str,
) -> Iterator[bytes]:
    """Yield the request, response and metadata records for a page.

    A revisit record replaces the response if the payload duplicates that of an earlier page.
    """

    def make_record_id(
        record_type: str, page_key: tuple[int | None, str] = (page_id, url)
    ) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {sha1.hex()} {page_key}').urn}>"

    def serialize_record(
        record_type: str,
        record_id: str,
        media_subtype: str,
        block: bytes,
        extra_headers: Mapping[str, str],
    ) -> bytes:
        headers = {
            "Type": record_type,
            "Record-ID": record_id,
            "Date": date,
            "Target-URI": target_uri,
            **extra_headers,
        }
        warc_headers = "".join(
            f"WARC-{name}: {value}\r\n" for name, value in headers.items()
        )
        content_headers = f"Content-Type: application/{media_subtype}\r\nContent-Length: {len(block)}\r\n"
        return (
            f"WARC/1.1\r\n{warc_headers}{content_headers}\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    target_uri = _UNSAFE_HEADER_CHAR_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", url
    )
    request_id = make_record_id("request")
    response_id = make_record_id("response")
    request = f"GET {target_uri} HTTP/1.0\r\n\r\n".encode()
    yield serialize_record("request", request_id, "http; msgtype=request", request, {})

    record_type, extra_headers = "response", {
        "Concurrent-To": request_id,
        "Payload-Digest": f"sha1:{_b32(sha1)}",
    }
    response = b"HTTP/1.0 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    response += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original_url is None or (original_page_id, original_url) == (page_id, url):
        response += payload
    else:
        record_type, original_record_id = "revisit", make_record_id(
            "response", (original_page_id, original_url)
        )
        extra_headers |= {
            "Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "Refers-To": original_record_id,
        }
    yield serialize_record(
        record_type, response_id, "http; msgtype=response", response, extra_headers
    )

    fields = b"" if page_id is None else b"page-id: %d\r\n" % page_id
    metadata_headers = {"Concurrent-To": response_id}
    yield serialize_record(
        "metadata", make_record_id("metadata"), "warc-fields", fields, metadata_headers
    )


def parse_records(raw_stream: BinaryIO, compressed: bool) -> Iterator[dict]:
    """Yield an archive's records as ``RECORD_SCHEMA`` rows.

    Malformed data yields an error row, and parsing resumes at the next record if possible.
    """
    stream = (
        gzip.GzipFile(fileobj=raw_stream, mode="rb")
        if compressed
        else io.BufferedReader(raw_stream)
    )
    lines = iter(lambda: stream.readline(_READ_BYTES), b"")
    is_resyncing = False
    try:
        for line in lines:
            if line.startswith(b"WARC/"):
                header_bytes = b"".join(
                    iter(lambda: next(lines, b"").lstrip(b"\r\n"), b"")
                )
                record = _parse_record(_parse_fields(header_bytes), stream)
                is_resyncing = "type" not in record
                yield record
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"error": "bytes outside any record"}
    except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"error": f"the rest of the file can't be decompressed: {exc}"}


def _parse_record(header_fields: list[tuple[str, str]], stream: BinaryIO) -> dict:
    headers = dict(header_fields)
    if not re.fullmatch("[0-9]{1,18}", length := headers.get("content-length", "")):
        return {"error": "a record without a length"}
    block, remaining = bytearray(), int(length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        block += chunk
        remaining -= len(chunk)
    if remaining:
        return {"error": "the file ends within a record"}

    record_type = headers.get("warc-type", "")
    content_type = headers.get("content-type", "")
    http_line = None
    header_bytes = b""
    payload = bytes(block)
    if content_type.startswith("application/http"):
        header_bytes, payload, *_ = *_HEADER_END_PATTERN.split(payload, maxsplit=1), b""
        start_line, _, header_bytes = header_bytes.partition(b"\n")
        http_line = start_line.decode(errors="replace").strip()
    elif content_type.startswith("application/warc-fields"):
        header_bytes, payload = payload, b""
    block_fields: dict[str, str] = {}
    for name, value in _parse_fields(header_bytes):
        block_fields[name] = (
            f"{block_fields[name]}, {value}" if name in block_fields else value
        )

    digest = _b32(hashlib.sha1(payload).digest())
    declared_digest = headers.get("warc-payload-digest", "")
    is_verifiable = record_type != "revisit" and re.fullmatch(
        "sha1:[A-Z2-7]{32}", declared_digest
    )
    return {
        "record_id": headers.get("warc-record-id"),
        "type": record_type,
        "url": headers.get("warc-target-uri", "").strip("<>"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "http_line": http_line,
        "fields": block_fields,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "error": (
            "the payload has another digest"
            if is_verifiable and declared_digest[5:] != digest
            else None
        ),
    }


def _parse_fields(header_bytes: bytes) -> list[tuple[str, str]]:
    """Parse headers into (lowercase name, value) pairs, unfolding continuation lines."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in parts if colon
    ]


def _b32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
