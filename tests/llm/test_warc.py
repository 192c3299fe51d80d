"""Test WARC reading and writing. The third-party and corrupt records are synthetic test data."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from spokehouse.llm.warc import (
    assemble_captures,
    extract_html_pages,
    read_records,
    resolve_revisits,
    write_archives,
)
from spokehouse.llm.warc_format import parse_records
from tests.helpers import assert_rows_equal, session_settings

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def record(warc_type, record_id, *concurrent_ids, block=b""):
    id_header = f"WARC-Record-ID: <{record_id}>\r\n" if record_id else ""
    link_headers = "".join(
        f"warc-concurrent-to:\r\n <{linked_id}>\r\n" for linked_id in concurrent_ids
    )
    headers = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\n{id_header}{link_headers}Content-Length: {len(block)}\r\n\r\n"
    return headers.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    pages = [
        (5, "http://a.example/5", WARC_LIKE_PAYLOAD),
        *[(2, "http://a.example/2 é\r\nX: y", WARC_LIKE_PAYLOAD)] * 2000,
        (None, "http://a.example/", WARC_LIKE_PAYLOAD),
        (3, None, None),
        (4, None, ""),
        (6, "http://a.example/long", "long " * 500_000),
    ]
    archive_dir = str(tmp_path / "web archives é")
    archives = write_archives(
        spark.createDataFrame(pages, PAGE_SCHEMA).repartition(3), archive_dir
    )
    assert sum(row.pages for row in archives.collect()) == len(pages)
    captures = resolve_revisits(
        assemble_captures(read_records(spark, archive_dir))
    ).selectExpr(
        "metadata[0].fields['page-id']",
        "response.type",
        "size(requests) + size(metadata)",
        "string(coalesce(original.response, response).payload)",
        "coalesce(original.response, response).payload_digest",
        "original.metadata[0].fields['page-id']",
    )

    def make_capture(page_id, html, refers_to=None):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        return (
            page_id,
            "revisit" if refers_to else "response",
            2,
            html,
            digest,
            refers_to,
        )

    revisits = [
        make_capture("5", WARC_LIKE_PAYLOAD, "2"),
        make_capture(None, WARC_LIKE_PAYLOAD, "2"),
        make_capture("4", "", "3"),
    ]
    originals = [
        make_capture("2", WARC_LIKE_PAYLOAD),
        make_capture("3", ""),
        make_capture("6", pages[-1][2]),
    ]
    assert_rows_equal(captures, originals + revisits)


def test_writes_one_gzip_member_per_record_without_deduplicating_small_payloads(
    spark, tmp_path
):
    pages = spark.createDataFrame(
        [(1, "a", "tiny"), (2, "b", "tiny")], PAGE_SCHEMA
    ).coalesce(1)
    write_archives(pages, str(tmp_path), min_revisit_bytes=5)
    (archive,), warc_types = tmp_path.iterdir(), []
    remaining = archive.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        (parsed,) = parse_records(
            io.BytesIO(decompressor.decompress(remaining)), compressed=False
        )
        warc_types.append(parsed["type"])
        remaining = decompressor.unused_data
    assert warc_types == ["request", "response", "metadata"] * 2


def test_retried_write_task_does_not_duplicate_records(spark, tmp_path):
    @F.udf("string")
    def flaky_url_udf(page_id):
        if page_id % 500 == 499 and not TaskContext.get().attemptNumber():
            raise OSError("the machine went away")
        return f"http://a.example/{page_id}"

    pages = (
        spark.range(1000, numPartitions=2)
        .toDF("page_id")
        .withColumn("url", flaky_url_udf("page_id"))
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        write_archives(pages.withColumn("html", F.col("page_id")), str(tmp_path))
    records = read_records(spark, str(tmp_path))
    assert records.count() == records.select("record_id").distinct().count() == 3000


def test_joins_records_across_files_in_either_link_direction(spark, tmp_path):
    plain_records = [
        record("warcinfo", "info"),
        record("response", "a", "a-request", "a-notes"),
        record("request", "b-request", "b"),
        record("metadata", "b-notes", "b-request"),
        record("request", "c-request", "c"),
        record("request", "lost", "nowhere"),
    ]
    gzip_records = [
        record("request", "a-request"),
        record("metadata", "a-notes"),
        record("metadata", "a-more", "a"),
        record("response", "b"),
        record("revisit", "c", "c-request"),
        record("resource", None),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    expected = [
        ("<a>", "response", ["<a-request>"], ["<a-more>", "<a-notes>"]),
        ("<b>", "response", ["<b-request>"], ["<b-notes>"]),
        ("<c>", "revisit", ["<c-request>"], []),
        ("<lost>", None, ["<lost>"], []),
        ("2.warc.gz#5", "resource", [], []),
    ]
    id_exprs = "requests.record_id", "sort_array(metadata.record_id)"
    assert_rows_equal(
        captures.selectExpr("capture_id", "response.type", *id_exprs), expected
    )


def test_extracts_only_successful_html_responses_and_reports_errors(spark, tmp_path):
    def make_response(
        name, http_head, body=b"", warc_type="response", extra_headers=""
    ):
        raw_record = record(
            warc_type, name, block=f"HTTP/1.1 {http_head}\r\n\r\n".encode() + body
        )
        headers = f"\r\nContent-Type: application/http\r\nWARC-Target-URI: {name}\r\n{extra_headers}"
        return raw_record.replace(b"\r\n", headers.encode(), 1)

    ok_head = "200 OK\r\nContent-Type: text/html; charset=latin1"
    records = [
        make_response(
            "page", f"{ok_head}\r\nContent-Encoding: gzip", gzip.compress(b"caf\xe9")
        ),
        make_response(
            "again",
            ok_head,
            warc_type="revisit",
            extra_headers="WARC-Refers-To: <page>\r\n",
        ),
        make_response(
            "stray",
            ok_head,
            warc_type="revisit",
            extra_headers="WARC-Refers-To: <elsewhere>\r\n",
        ),
        make_response("packed", f"{ok_head}\r\nContent-Encoding: br", b"\x0b"),
        make_response("picture", "200 OK\r\nContent-Type: image/png"),
        make_response("gone", "404 Not Found"),
        record("request", "unanswered"),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(records))
    pages = extract_html_pages(assemble_captures(read_records(spark, str(tmp_path))))
    expected = [
        ("page", "café", None),
        ("again", "café", None),
        ("stray", None, "the revisited payload is in none of the archives"),
        ("packed", None, "unsupported content encoding br"),
    ]
    assert_rows_equal(pages.dropna(subset="page_id").drop("page_id"), expected)


GOOD = record("resource", "good", block=b"content")
WRONG_DIGEST = GOOD.replace(
    b"Content", b"WARC-Payload-Digest: sha1:%b\r\nContent" % (b"A" * 32)
)


@pytest.mark.parametrize(
    ("content", "compressed", "damaged"),
    [
        (b"", False, []),
        (GOOD + b"junk\nmore junk\n" + GOOD, False, [False, True, False]),
        (GOOD.replace(b"Length: 7", b"Length: x") + GOOD, False, [True, False]),
        (GOOD + GOOD[:-9], False, [False, True]),
        (WRONG_DIGEST, False, [True]),
        (gzip.compress(GOOD) + b"junk", True, [False, True]),
    ],
)
def test_reports_corrupt_records_without_affecting_valid_records(
    content, compressed, damaged
):
    records = parse_records(io.BytesIO(content), compressed)
    assert [parsed["error"] is not None for parsed in records] == damaged
