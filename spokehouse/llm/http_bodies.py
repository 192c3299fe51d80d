"""Decode raw HTTP response bodies to text (RFC 9110 and 9112)."""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Mapping
from contextlib import suppress

_CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""
_GZIP_MAGIC = b"\x1f\x8b"
# The HTML spec requires the charset to be declared within this many bytes, and treats the two
# aliases below as windows-1252.
_CHARSET_PRESCAN_BYTES = 1024
_WINDOWS_1252_ALIASES = ("iso8859-1", "ascii")
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_LE: "utf-16",
    codecs.BOM_BE: "utf-16",
}


def decode_body(payload: bytes, headers: Mapping[str, str]) -> str:
    """Dechunk, decompress and decode a response body. Raises ``ValueError`` on failure.

    Some crawlers dechunk and decompress the body but keep the original headers, so a body whose
    leading bytes don't match its headers is used as is.
    """
    if "chunked" in headers.get(
        "transfer-encoding", ""
    ).lower() and _CHUNK_HEADER_PATTERN.match(payload):
        payload = _dechunk(payload)
    payload = _decompress(payload, headers.get("content-encoding", "").lower())
    return _decode_text(payload, headers.get("content-type", ""))


def _dechunk(payload: bytes) -> bytes:
    chunks, end = [], 0
    while end < len(payload) and (header := _CHUNK_HEADER_PATTERN.match(payload, end)):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        end = header.end() + size
        chunks.append(payload[header.end() : end])
    raise ValueError("the body ends before its last chunk")


def _decompress(payload: bytes, content_encoding: str) -> bytes:
    if content_encoding not in ("", "identity", "gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {content_encoding}")
    try:
        if content_encoding.endswith("gzip") and payload.startswith(_GZIP_MAGIC):
            return zlib.decompress(payload, wbits=31)
        if content_encoding == "deflate" and payload:
            return zlib.decompress(payload, wbits=15 if payload[0] & 0x0F == 8 else -15)
    except zlib.error as exc:
        raise ValueError(f"the body can't be decompressed: {exc}") from exc
    return payload


def _decode_text(payload: bytes, content_type: str) -> str:
    """Decode using the first known charset from the BOM, Content-Type header or meta tag."""
    prefix = payload[:_CHARSET_PRESCAN_BYTES].decode("latin-1")
    charsets = [
        charset for bom, charset in _BOM_ENCODINGS.items() if payload.startswith(bom)
    ]
    charsets += re.findall(f"(?ai){_CHARSET_PATTERN}", content_type)
    charsets += re.findall(f"(?ai)<meta[^>]*{_CHARSET_PATTERN}", prefix)
    for charset in charsets:
        with suppress(LookupError, UnicodeError):
            is_cp1252_alias = codecs.lookup(charset).name in _WINDOWS_1252_ALIASES
            return payload.decode(
                "cp1252" if is_cp1252_alias else charset, errors="replace"
            )
    return payload.decode(errors="replace")
