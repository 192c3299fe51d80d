"""Split a file's bytes into chunks aligned to record boundaries.

This module is shipped to the executors with the job, so it uses only the standard library.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

_CELL = rb'(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
_RECORD = rb"%b(?:,%b)*+" % (_CELL, _CELL)

# Patterns by record format, matching the longest prefix of complete records and the header.
_COMPLETE_RECORD_PATTERNS = {
    "csv_lines": re.compile(rb"(?s).*[\r\n]"),
    "csv_quoted": re.compile(rb"(?:%b[\r\n])++" % _RECORD),
    "text_lines": re.compile(
        rb"(?s).*(?:[\n-\r\x1c-\x1e]|\xc2\x85|\xe2\x80[\xa8\xa9])"
    ),
    None: re.compile(rb"(?s).*"),
}
_HEADER_PATTERNS = {
    "csv_lines": re.compile(rb"[^\r\n]+"),
    "csv_quoted": re.compile(rb"(?=[^\r\n])%b" % _RECORD),
}


class Chunk(NamedTuple):
    """A byte range starting at ``offset``, with the CSV header if it was in an earlier chunk."""

    offset: int
    header: bytes | None
    content: bytes


class FileSummary(NamedTuple):
    """File-level metadata shared by all chunks of a file."""

    size_bytes: int
    content_sha256: str
    is_utf8: bool
    chunked: bool


def split_stream(
    stream: BinaryIO, record_format: str | None, chunk_bytes: int
) -> Iterator[Chunk]:
    """Split a stream losslessly into chunks of about ``chunk_bytes``; if empty, yield one chunk."""
    offset = 0
    header = None
    buffer = b""
    limit = chunk_bytes
    while data := stream.read(limit + 1 - len(buffer)):
        buffer += data
        if len(buffer) <= limit:
            continue
        start = (
            len(codecs.BOM_UTF8)
            if not offset and buffer.startswith(codecs.BOM_UTF8)
            else 0
        )
        if not (
            records_match := _COMPLETE_RECORD_PATTERNS[record_format].match(
                buffer, start, limit
            )
        ):
            # Double the limit so that finding the end of a very long record takes linear time.
            limit *= 2
            continue
        content = buffer[: records_match.end()]
        buffer = buffer[records_match.end() :]
        yield Chunk(offset, header, content)
        offset = offset + len(content)
        limit = max(chunk_bytes, len(buffer))
        if header is None and record_format in _HEADER_PATTERNS:
            header = (
                header_match := _HEADER_PATTERNS[record_format].search(content, start)
            ) and header_match[0]
    yield Chunk(offset, header, buffer)


def summarise(chunks: Iterable[Chunk]) -> tuple[FileSummary, Chunk]:
    """Compute file-level metadata from a file's chunks and return it with the last chunk."""
    digest = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    is_utf8 = True

    def try_decode(content: bytes, final: bool = False) -> bool:
        try:
            decoder.decode(content, final)
        except UnicodeDecodeError:
            return False
        return True

    for chunk in chunks:
        digest.update(chunk.content)
        is_utf8 = is_utf8 and try_decode(chunk.content)
    size_bytes = chunk.offset + len(chunk.content)
    is_utf8 = is_utf8 and try_decode(b"", final=True)
    return (
        FileSummary(size_bytes, digest.hexdigest(), is_utf8, chunked=chunk.offset > 0),
        chunk,
    )
