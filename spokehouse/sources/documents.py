"""Decode the binary content of a DataFrame of files into text."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.sources import decoders

Decoder = Callable[[bytes], str]

UNREADABLE_FILE_ERROR = "the file could not be read"

# Spark's maximum value size, minus headroom for the rest of the row.
_MAX_VALUE_BYTES = 2**31 - 2**20

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(decoders)


def reassemble_files(chunks_df: DataFrame) -> DataFrame:
    """Concatenate each file's chunks, for non-splittable formats.

    Only multi-chunk files are shuffled, and the raw zone stores those in separate partitions.
    Files that exceed Spark's maximum value size get null content.
    """
    group_cols = chunks_df.drop("offset", "header", "content").columns
    within_limit = F.col("size_bytes") <= _MAX_VALUE_BYTES
    sorted_chunks = F.sort_array(
        F.collect_list(F.when(within_limit, F.struct("offset", "content")))
    )["content"]
    content = F.when(
        within_limit,
        F.array_join(sorted_chunks.cast("array<string>"), "").cast("binary"),
    )
    reassembled_df = (
        chunks_df.where("chunked").groupBy(group_cols).agg(content.alias("content"))
    )
    reassembled_df = reassembled_df.withColumn("offset", F.lit(0))
    return chunks_df.where("not chunked").unionByName(
        reassembled_df, allowMissingColumns=True
    )


def decode_files(
    files_df: DataFrame,
    plain: Sequence[str],
    decoders_by_ext: Mapping[str, Decoder] | None = None,
) -> DataFrame:
    """Replace each chunk's ``content`` with ``text`` and ``error``; exactly one is non-null.

    Files whose ``extension`` is in ``plain`` are decoded as UTF-8 in the JVM, with the CSV header
    prepended to later chunks. Only content for formats in ``decoders_by_ext`` is sent to Python.
    Decoding is all-or-nothing per file, and an unreadable file yields a single error row.
    """
    content = F.col("content")
    extension = F.col("extension")
    is_first_chunk = F.col("offset") == 0
    is_plain = extension.isin(*plain) & F.col("is_utf8")
    files_df = files_df.where(is_first_chunk | is_plain)
    utf8_text = content.cast("string")
    text_with_header = F.concat_ws(
        "\n", F.lit(""), F.col("header").cast("string"), utf8_text
    )
    text = F.when(
        is_plain, F.when(is_first_chunk, utf8_text).otherwise(text_with_header)
    )
    error = (
        F.when(
            ~extension.isin(*plain, *(decoders_by_ext or ())),
            "no reader for this type of file",
        )
        .when(F.col("size_bytes").isNull(), UNREADABLE_FILE_ERROR)
        .when(content.isNull(), "the document is too large to be read as one text")
        .when(extension.isin(*plain) & ~F.col("is_utf8"), "the file is not UTF-8")
    )
    if decoders_by_ext:
        encoded_content = F.when(extension.isin(*decoders_by_ext), content)
        files_df = files_df.withColumn(
            "decoded", _decode(decoders_by_ext, extension, encoded_content)
        )
        text = text.otherwise(F.col("decoded.text"))
        error = error.otherwise(F.col("decoded.error"))
    return files_df.withColumns({"text": text, "error": error}).drop(
        "content", "decoded"
    )


def _decode(
    decoders_by_ext: Mapping[str, Decoder], extension: Column, content: Column
) -> Column:
    def decode_file(ext: str, data: bytes | None) -> tuple[bytes | None, str | None]:
        if data is None:
            return None, None
        try:
            return decoders_by_ext[ext](data).encode(), None
        except Exception as exc:
            # A corrupt file can make a decoder raise any exception, and must not fail the task.
            return None, f"the {ext} file could not be decoded: {exc!r}"

    @F.arrow_udf("text string, error string")
    def decode(extensions: pa.Array, contents: pa.Array) -> pa.Array:
        results = map(decode_file, extensions.to_pylist(), contents.to_pylist())
        return pa.array(results, pa.struct({"text": pa.string(), "error": pa.string()}))

    # Mark the UDF nondeterministic so that filtering on its result doesn't decode each file twice.
    return decode.asNondeterministic()(extension, content)


def readable(scanned_df: DataFrame) -> DataFrame:
    """Return the scanned rows that came from readable files."""
    return scanned_df.where(F.col("error").isNull()).drop("error")


def unreadable_files(scanned_df: DataFrame) -> DataFrame:
    """Return the ``path`` and failure ``reason`` of each unreadable file in a scan."""
    return scanned_df.where(F.col("error").isNotNull()).select(
        "path", F.col("error").alias("reason")
    )
