"""Extract text from a single DOCX or PDF file. Decoders raise on unreadable input.

This module is shipped to the executors with the job, so it uses only the standard library.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

_DOCX_NAMESPACE = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_DOCX_SPECIAL_CHARS = {
    "tab": "\t",
    "ptab": "\t",
    "br": "\n",
    "cr": "\n",
    "noBreakHyphen": "-",
}


def docx_text(content: bytes) -> str:
    """Extract the top-level paragraphs of a DOCX body, one per line. Tables are skipped."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        body = ElementTree.fromstring(archive.read("word/document.xml")).find(
            f"{_DOCX_NAMESPACE}body"
        )
    if body is None:
        raise ValueError("the document has no body")
    return "\n".join(
        "".join(_pieces(paragraph)) for paragraph in body.findall(f"{_DOCX_NAMESPACE}p")
    )


def _pieces(element: ElementTree.Element) -> Iterator[str]:
    """Yield the text of all runs under ``element``, including hyperlinks and tracked insertions."""
    for child in element:
        if child.tag != f"{_DOCX_NAMESPACE}r":
            yield from _pieces(child)
            continue
        for node in child:
            tag = node.tag.removeprefix(_DOCX_NAMESPACE)
            if tag == "t":
                yield node.text or ""
            elif node.get(f"{_DOCX_NAMESPACE}type") not in ("page", "column"):
                yield _DOCX_SPECIAL_CHARS.get(tag, "")


_PDF_OBJECT = re.compile(rb"\b(\d+)\s+\d+\s+obj\b(.*?)endobj", re.DOTALL)
_PDF_TOKEN = re.compile(
    rb"\((?P<literal>(?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*)\)"
    rb"|<(?P<hex>[0-9A-Fa-f\s]*)>"
    rb"|(?P<sideways>(?<![\d.])-?0(?:\.0*)?\s+T[dD])"
    rb"|(?P<number>-?(?:\d+\.?\d*|\.\d+))"
    rb"|/[^\s/\[(<]*"
    rb"|(?P<operator>[A-Za-z'\"*]+)",
    re.DOTALL,
)
_PDF_ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
}
_PDF_UNSUPPORTED = re.compile(rb"/(Encrypt|ObjStm|Type0|Differences)\b")
_PDF_STREAM = re.compile(rb"(?s)\bstream\r?\n.*?endstream")
# Minimum rightward offset, in thousandths of the font size, that may represent a space.
_PDF_WORD_GAP = 100


def plain_pdf_text(content: bytes) -> str:
    """Extract text in page order from a simple, single-column, Windows-1252 PDF.

    Files with encryption, object streams, custom font encodings, embedded objects or individually
    positioned words are rejected to avoid garbled output. For those, configure a decoder
    from a PDF library.
    """
    if not content.startswith(b"%PDF-") or b"%%EOF" not in content[-1024:]:
        raise ValueError("not a complete PDF")
    if unsupported := _PDF_UNSUPPORTED.search(_PDF_STREAM.sub(b"", content)):
        raise ValueError(f"not a plain PDF: it uses {unsupported[1].decode()}")
    objects = {int(object_id): body for object_id, body in _PDF_OBJECT.findall(content)}

    def resolve_refs(body: bytes, key: bytes) -> list[bytes]:
        entries = re.findall(rb"/%b\s*(\[[^\]]*\]|\d+\s+\d+\s+R)" % key, body) or [b""]
        return [
            objects[int(object_id)]
            for object_id in re.findall(rb"(\d+)\s+\d+\s+R", entries[-1])
        ]

    def iter_page_texts(node: bytes) -> Iterator[str]:
        yield _extract_page_text(
            b"\n".join(map(_decode_pdf_stream, resolve_refs(node, b"Contents")))
        )
        for child in resolve_refs(node, b"Kids"):
            yield from iter_page_texts(child)

    return "".join(
        iter_page_texts(resolve_refs(resolve_refs(content, b"Root")[0], b"Pages")[0])
    )


def _decode_pdf_stream(body: bytes) -> bytes:
    header, data = re.fullmatch(
        rb"(.*?)stream\r?\n(.*)endstream\s*", body, re.DOTALL
    ).groups()
    filters = re.findall(rb"/(\w+)Decode\b", header)
    if filters not in ([], [b"Flate"]):
        raise ValueError("not a plain PDF: unknown compression")
    return zlib.decompress(data) if filters else data


def _extract_page_text(page: bytes) -> str:
    output = bytearray()
    operands = b""
    numbers = []
    line_y = None
    for token in _PDF_TOKEN.finditer(page):
        if token.lastgroup == "literal":
            operands += re.sub(
                rb"(?s)\\([0-7]{1,3})|\\\r?(.)", _unescape, token["literal"]
            )
        elif token.lastgroup == "hex":
            operands += bytes.fromhex(token["hex"].decode())
        elif token.lastgroup == "number":
            numbers.append(float(token["number"]))
        elif operator := token["operator"]:
            has_word_gap = (
                operator == b"TJ" and min(numbers, default=0) <= -_PDF_WORD_GAP
            )
            # An absolute position starts a new line only if the previous y is known and differs.
            is_same_line = (
                operator == b"Tm" and output and line_y in (None, numbers[-1])
            )
            if has_word_gap or is_same_line or operator == b"Do":
                raise ValueError(
                    f"not a plain PDF: it places text with {operator.decode()}"
                )
            if operator in (b"Tm", b"Td", b"TD", b"T*", b"'", b'"'):
                line_y = numbers[-1] if operator == b"Tm" else None
            needs_newline = (
                operator in (b"Td", b"TD", b"Tm", b"ET") and output[-1:] not in b"\n"
            )
            if needs_newline or operator in (b"T*", b"'", b'"'):
                output += b"\n"
            if operator in (b"Tj", b"TJ", b"'", b'"'):
                output += operands
            operands, numbers = b"", []
    return output.decode("cp1252", "replace")


def _unescape(escape: re.Match[bytes]) -> bytes:
    octal, char = escape.groups()
    return bytes([int(octal, 8) % 256]) if octal else _PDF_ESCAPES.get(char, char)
