"""Detect text spans by regex, join them back to their source rows, and replace them.

A span is a struct whose first fields are ``start``, ``rank``, ``kind`` and ``end``. Offsets are
zero-based code points, and ``end`` is exclusive. Spans sort by start, then by their kind's rank.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.frames import wrap_rows, sanitize_text
from spokehouse.session import stored

ROW_KEY = ["id_key", "text_key"]
SPAN_FIELDS = {
    **dict.fromkeys(ROW_KEY, pa.int64()),
    "start": pa.int32(),
    "rank": pa.int32(),
    "kind": pa.string(),
    "end": pa.int32(),
}


class Detector(NamedTuple):
    """A rule that selects the leftmost non-overlapping matches of ``pattern`` that pass ``valid``.

    ``hint`` is an RE2 prefilter that Arrow applies to a whole batch in linear time. Only texts that
    match it are searched, so it must match every text that contains a valid match.
    """

    kind: str
    hint: str
    pattern: str
    valid: Callable[[re.Match], bool] = bool


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``ROW_KEY`` (hashes of id and text), the sanitized text and ``extra_cols``."""
    keys = (key.alias(name) for name, key in _row_key().items())
    return docs.select(*keys, sanitize_text(), *extra_cols)


def detect_spans(
    batch: pa.RecordBatch, detectors: Sequence[Detector]
) -> Iterator[tuple[int, dict, re.Match]]:
    """Yield ``(row index, span, match)`` per valid match in a :func:`select_keyed_texts` batch."""
    metadata = batch.drop_columns("text")
    for rank, (kind, hint, pattern, is_valid) in enumerate(detectors):
        candidate_indices = np.flatnonzero(
            pc.match_substring_regex(batch["text"], hint)
        )
        for row_index, row in zip(
            candidate_indices, metadata.take(candidate_indices).to_pylist()
        ):
            for match in filter(
                is_valid, re.finditer(pattern, batch["text"][row_index].as_py())
            ):
                span = {
                    "start": match.start(),
                    "rank": rank,
                    "kind": kind,
                    "end": match.end(),
                }
                yield row_index, row | span, match


def attach_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a sorted ``spans`` array to each document, from a DataFrame with one row per span."""
    span = F.struct(*spans.drop(*ROW_KEY).columns)
    grouped = spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    # Materialize first so that Spark can split join partitions skewed by heavily duplicated rows.
    grouped = stored(grouped, "spans")
    joined = wrap_rows(docs, ["spans"], **_row_key()).join(grouped, ROW_KEY, "left")
    return joined.select("row.*", F.coalesce("spans", F.array()).alias("spans"))


def summarize_spans(base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a SHA-256 of the serialized base spans, and all spans as text."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    base_spans = F.filter("spans", lambda span: span["kind"].isin(*base_kinds))
    return [
        *(count_spans("kind", kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    ]


def count_spans(field: str, value: str) -> Column:
    """Count the ``spans`` in a row whose ``field`` equals ``value``."""
    return F.size(F.filter("spans", lambda span: span[field] == value)).cast("bigint")


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``, merging overlapping spans into the first.

    Only texts with spans are sent to the Python UDF. Spark's built-in ``substring`` scans from the
    start of the text on every call, which takes quadratic time on a long list of addresses.
    """

    @F.arrow_udf("string")
    def rewrite_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists)
        return pa.array(
            (
                row_text and _apply_replacements(row_text, row_spans.as_py())
                for row_text, row_spans in rows
            ),
            "string",
        )

    valid_text = F.make_valid_utf8(text)
    return F.coalesce(
        rewrite_texts(F.when(F.size(spans) > 0, valid_text), spans), valid_text
    )


def _apply_replacements(text: str, spans: Sequence[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += text[offset : span["start"]], span["replacement"]
        offset = max(offset, span["end"])
    return "".join(parts) + text[offset:]


def _row_key() -> dict[str, Column]:
    return dict(zip(ROW_KEY, (F.xxhash64("doc_id"), F.xxhash64("text"))))
