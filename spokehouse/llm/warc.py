"""Write pages to WARC files and read them back as one nested row per capture."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokehouse.llm.frames import SideTableWriter, sanitize_text
from spokehouse.llm.http_bodies import decode_body
from spokehouse.llm.warc_format import (
    RECORD_SCHEMA,
    build_capture_records,
    parse_records,
)
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import stored
from spokehouse.sources.folders import Folder
from spokehouse.sources.stores import (
    list_files,
    resolve_filesystem,
    repartition_listing,
)

_BYTES_PER_BATCH = 8 * 1024 * 1024
_RECORDS_PER_FILE = 1_000_000
_CONTENT_RECORD_TYPES = ("response", "revisit", "resource")
_DECODED_PAGE_SCHEMA = pa.schema({"html": pa.string(), "error": pa.string()})


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> DataFrame:
    """Write pages to WARC files and return each new ``archive`` with its count of ``pages``.

    Each page (``page_id``, ``url``, ``html``) becomes a request, a response and a metadata record,
    each a separate gzip member. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    lowest ``page_id`` stores the payload and the others become revisit records. Null html becomes
    an empty payload, a null url becomes ``about:blank``, null ids sort last, and duplicate rows
    produce the same capture.

    Each task writes one temporary file and renames it on completion, so a retry overwrites it.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    sort_key = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    duplicate_payloads = (
        pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .selectExpr("sha1", "first.page_id AS first_id", "first.url AS first_url")
    )
    uri = Folder(pages.sparkSession, folder).uri()
    run_id = uuid.uuid4().hex[:12]
    driver_fs, path = resolve_filesystem(uri)
    driver_fs.create_dir(path)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, base_path = resolve_filesystem(uri)
        task_context, page_count = TaskContext.get(), 0
        filename = f"{run_id}-{task_context.partitionId():05}.warc.gz"
        temp_path = f"{base_path}/{filename}.{task_context.taskAttemptId()}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for batch in chain([first_batch], batches):
                page_count += len(batch)
                for page in batch.to_pylist():
                    for record in build_capture_records(date=timestamp, **page):
                        archive.write(gzip.compress(record, compresslevel=1, mtime=0))
        fs.move(temp_path, f"{base_path}/{filename}")
        yield pa.record_batch({"archive": [filename], "pages": [page_count]})

    joined = pages.join(broadcast_if_small(duplicate_payloads), "sha1", "left")
    return stored(
        joined.mapInArrow(write_partition, "archive string, pages bigint"), "archives"
    )


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into one row per record.

    Files are streamed, so they can be any size. ``payload_bytes`` and ``payload_digest`` are
    computed from the bytes read, even when ``payloads`` is false. A corrupt record, or the corrupt
    remainder of a file, produces a row with an ``error``.
    """
    archives = list_files(spark, folder).where(F.col("path").rlike(r"\.warc(\.gz)?$"))
    uri = Folder(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(uri)
        buffer, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with fs.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                for record_no, record in enumerate(
                    parse_records(stream, path.endswith(".gz"))
                ):
                    payload = record.get("payload") if payloads else None
                    buffer.append(
                        record
                        | {"archive": path, "record_no": record_no, "payload": payload}
                    )
                    buffered_bytes += 2048 + len(payload or b"")
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    return repartition_listing(archives).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture, with ``response``, ``requests`` and ``metadata``.

    A record is grouped with a response, revisit or resource record if either references the other
    through ``WARC-Concurrent-To``, or if it references a record grouped that way. A capture may
    span archives. An unmatched request or metadata record becomes a capture with no response.
    Records are deduplicated by id; other record types and corrupt file remainders are dropped.
    """
    capture_records = records.where(
        F.col("type").isin(*_CONTENT_RECORD_TYPES, "request", "metadata")
    )
    fallback_id = F.concat_ws("#", "archive", "record_no")
    records = stored(
        capture_records.withColumn("record_id", F.coalesce("record_id", fallback_id)),
        "records",
    )
    side_writer = SideTableWriter(
        records.sparkSession, records.count() // _RECORDS_PER_FILE
    )
    is_content = F.col("type").isin(*_CONTENT_RECORD_TYPES)
    content_records = records.where(is_content)
    auxiliary_records = records.where(~is_content)

    # Deduplicate at each step, or records that share an id would fan out in the joins.
    references = auxiliary_records.select(
        F.explode("concurrent_to").alias("target"), "record_id"
    )
    references = side_writer.stored(references.distinct(), "concurrent")

    def add_referrers(members: DataFrame) -> DataFrame:
        referrers = references.join(members.toDF("target", "capture_id"), "target")
        return side_writer.stored(
            members.union(referrers.drop("target")).distinct(), "members"
        )

    member_ids_expr = "explode(array_append(concurrent_to, record_id)) AS record_id"
    members = add_referrers(
        content_records.selectExpr(member_ids_expr, "record_id AS capture_id")
    )
    linked_records = auxiliary_records.dropDuplicates(["record_id"]).join(
        add_referrers(members), "record_id", "left"
    )

    def record_if_type(*types: str) -> Column:
        return F.when(F.col("type").isin(*types), F.struct(*records.columns))

    return (
        content_records.unionByName(linked_records, allowMissingColumns=True)
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            F.any_value(record_if_type(*_CONTENT_RECORD_TYPES), ignoreNulls=True).alias(
                "response"
            ),
            F.collect_list(record_if_type("request")).alias("requests"),
            F.collect_list(record_if_type("metadata")).alias("metadata"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join each revisit to the ``original`` capture that contains its payload, if one exists."""
    captures = stored(captures, "captures")
    refers_to = F.col("response.refers_to")
    originals = captures.select(F.struct("*").alias("original"))
    revisits = captures.where(refers_to.isNotNull())
    resolved = revisits.join(
        originals, refers_to == F.col("original.capture_id"), "left"
    )
    return resolved.unionByName(
        captures.where(refers_to.isNull()), allowMissingColumns=True
    )


def extract_html_pages(captures: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each successfully fetched HTML page.

    Revisits use the original capture's content. If the metadata has no page id, a hash of the
    capture id is used. A page that is corrupt, can't be decoded or is missing its original has null
    html and an ``error``.
    """

    @F.arrow_udf(from_arrow_schema(_DECODED_PAGE_SCHEMA))
    def decode_pages(records: pa.Array) -> pa.Array:
        return pa.array(
            (_decode_page(r.as_py()) for r in records), pa.struct(_DECODED_PAGE_SCHEMA)
        )

    is_revisit = F.col("response.type") == "revisit"
    content = F.when(is_revisit, F.col("original.response")).otherwise(
        F.col("response")
    )
    is_success = F.col("response.http_line").rlike(r"^\S+ +2")
    is_html = content["fields"]["content-type"].rlike("(?i)html")
    metadata_page_id = F.get("metadata", 0)["fields"]["page-id"].try_cast("bigint")
    return (
        resolve_revisits(captures.where(F.col("response").isNotNull()))
        .where(F.coalesce(is_success & is_html, F.lit(True)))
        .withColumn("page_id", F.coalesce(metadata_page_id, F.xxhash64("capture_id")))
        .withColumn("page", decode_pages(content))
        .select("page_id", "response.url", "page.*")
    )


def _decode_page(record: dict | None) -> dict:
    if record is None or record["type"] == "revisit":
        return {"error": "the revisited payload is in none of the archives"}
    if record["error"]:
        return {"error": record["error"]}
    try:
        text = decode_body(record["payload"], dict(record["fields"]))
    except ValueError as exc:
        return {"error": str(exc)}
    # Some charsets can decode to lone surrogates, which can't be encoded as UTF-8.
    return {"html": text.encode(errors="replace")}
