"""Tests for HTTP body decoding. All responses, including the corrupt ones, are synthetic."""

import gzip
import zlib

import pytest

from spokehouse.llm.http_bodies import decode_body

PAGE = "<p>Café “open”</p>"
PAGE_WITH_META_CHARSET = f'<meta charset="windows-1252">{PAGE}'
CHUNKED = {"transfer-encoding": "Chunked"}
GZIP = {"content-encoding": "gzip"}


def chunked(body):
    chunks = [body[start : start + 11] for start in range(0, len(body), 11)]
    return b"".join(
        b"%X;x=y\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


@pytest.mark.parametrize(
    ("payload", "headers", "text"),
    [
        (b"", CHUNKED | GZIP, ""),
        (chunked(gzip.compress(PAGE.encode(), mtime=0)), CHUNKED | GZIP, PAGE),
        (PAGE.encode(), CHUNKED | GZIP, PAGE),
        (zlib.compress(PAGE.encode()), {"content-encoding": "deflate"}, PAGE),
        (
            zlib.compress(PAGE.encode(), wbits=-15),
            {"content-encoding": "deflate"},
            PAGE,
        ),
        (
            PAGE.encode("cp1252"),
            {"content-type": "text/html; Charset=ISO-8859-1"},
            PAGE,
        ),
        (
            PAGE_WITH_META_CHARSET.encode("cp1252"),
            {"content-type": "text/html; charset=hex"},
            PAGE_WITH_META_CHARSET,
        ),
        (PAGE.encode("utf-16"), {"content-type": "text/html; charset=utf-8"}, PAGE),
        (b"a\xffb", {}, "a�b"),
    ],
)
def test_decodes_body_to_text(payload, headers, text):
    assert decode_body(payload, headers) == text


@pytest.mark.parametrize(
    ("payload", "headers"),
    [
        (chunked(PAGE.encode())[:30], CHUNKED),
        (b"F" * 40 + b"\r\nshort", CHUNKED),
        (gzip.compress(PAGE.encode(), mtime=0)[:20], GZIP),
        (b"\x0b\x02", {"content-encoding": "br"}),
    ],
)
def test_rejects_undecodable_body(payload, headers):
    with pytest.raises(ValueError):
        decode_body(payload, headers)
