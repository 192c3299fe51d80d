"""Ingest files as one row per chunk, from a drop folder or a DataFrame of files.

Files of any size and name keep their original path and are split losslessly. Each chunk ends on a
record boundary and includes its file's CSV header, checksum and UTF-8 validity flag, so any task
can parse it independently. File content is never shuffled.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokehouse.sources import chunks
from spokehouse.sources.chunks import split_stream, summarise
from spokehouse.sources.folders import Folder
from spokehouse.sources.stores import resolve_filesystem, repartition_listing

CHUNK_BYTES = 1024 * 1024

_BYTES_PER_BATCH = 8 * 1024 * 1024
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "content_sha256": pa.string(),
        "is_utf8": pa.bool_(),
        "chunked": pa.bool_(),
        "offset": pa.int64(),
        "header": pa.binary(),
        "content": pa.binary(),
    }
)

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(chunks)


def read_chunks(
    folder: str,
    listing_df: DataFrame,
    record_format: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read the listed files as chunks. An unreadable file yields one row with null content.

    Multi-chunk files are read twice: first to compute file-level metadata, then to emit the chunks.
    If a file changes between the two passes, the task fails and is retried.
    """
    uri = Folder(listing_df.sparkSession, folder).uri()

    def iter_chunk_rows(
        open_file: Callable[[], BinaryIO], record_format: str | None
    ) -> Iterator[dict]:
        try:
            with open_file() as stream:
                summary, last_chunk = summarise(
                    split_stream(stream, record_format, chunk_bytes)
                )
        except OSError:
            yield {"offset": 0, "chunked": False}
            return
        if not summary.chunked:
            yield summary._asdict() | last_chunk._asdict()
            return
        digest = hashlib.sha256()
        with open_file() as stream:
            for chunk in split_stream(stream, record_format, chunk_bytes):
                digest.update(chunk.content)
                yield summary._asdict() | chunk._asdict()
        if digest.hexdigest() != summary.content_sha256:
            raise OSError("A file changed while it was read.")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(uri)
        buffer, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            open_file = partial(
                filesystem.open_input_stream,
                f"{base_path}/{file['path']}",
                compression=None,
            )
            for row in iter_chunk_rows(open_file, file["record_format"]):
                buffer.append(file | row)
                buffered_bytes += 1024 + len(row.get("content", b""))
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)

    files_df = (
        repartition_listing(listing_df)
        .drop("size_bytes")
        .withColumn("record_format", record_format)
    )
    return files_df.mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA, prefer_timestamp_ntz=True)
    )


def split_into_chunks(
    files_df: DataFrame, record_format: Column, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Chunk a DataFrame of files like :func:`read_chunks`. Only oversized files go to Python."""
    split_type = pa.struct(
        {"offset": pa.int64(), "header": pa.binary(), "length": pa.int32()}
    )

    @F.arrow_udf("array<struct<offset bigint, header binary, length int>>")
    def compute_splits(contents: pa.Array, formats: pa.Array) -> pa.Array:
        def get_file_splits(content: bytes, record_format: str | None) -> list[tuple]:
            file_chunks = split_stream(io.BytesIO(content), record_format, chunk_bytes)
            return [
                (chunk.offset, chunk.header, len(chunk.content))
                for chunk in file_chunks
            ]

        pairs = zip(contents.to_pylist(), formats.to_pylist())
        return pa.array(
            [data and get_file_splits(data, fmt) for data, fmt in pairs],
            pa.list_(split_type),
        )

    content = F.col("content")
    size_bytes = F.octet_length("content")
    with_metadata_df = files_df.select(
        "path",
        "modified_at",
        size_bytes.cast("bigint").alias("size_bytes"),
        F.sha2(content, 256).alias("content_sha256"),
        F.is_valid_utf8(content.cast("string")).alias("is_utf8"),
        content,
        compute_splits(F.when(size_bytes > chunk_bytes, content), record_format).alias(
            "cuts"
        ),
    )
    chunk_content = F.substring(
        content, F.col("offset").cast("int") + 1, F.col("length")
    )
    chunk_cols = {
        "offset": F.zeroifnull("offset"),
        "content": F.coalesce(chunk_content, content),
    }
    is_chunked = F.coalesce(F.array_size("cuts") > 1, F.lit(False)).alias("chunked")
    exploded_df = with_metadata_df.select("*", is_chunked, F.inline_outer("cuts"))
    return exploded_df.withColumns(chunk_cols).select(_CHUNK_SCHEMA.names)
