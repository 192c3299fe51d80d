"""Detect personal data and the terms that disclose it (Sánchez and Batet, C-sanitized, 2016).

The protected entities are addresses and numbers matched by regex. An entity that occurs in ``n`` of
``N`` documents has information content ``log(N / n)``. A term discloses its pointwise mutual
information with the entity, which is the full amount if the term occurs nowhere else. A term above
the threshold is sanitised everywhere, since it identifies the entity even where the entity is
absent. It is generalised to its prefix if the class of all terms with that prefix is safe, and
redacted otherwise.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokehouse.llm.hashing import (
    RaggedArray,
    TokenizedBatch,
    tokenize_without_punctuation,
    slice_batches,
    mix,
)
from spokehouse.llm.spans import (
    ROW_KEY,
    SPAN_FIELDS,
    Detector,
    attach_spans,
    detect_spans,
    select_keyed_texts,
    replace_spans,
)
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import stored

TERM_PREFIX_LENGTH = 2

_MAX_BLOOM_FILTER_BITS = 1 << 27
_UTF8_CHAR_LENGTHS = np.digitize(np.arange(256), [0, 0xC0, 0xE0, 0xF0])


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    if not 12 <= len(digits := _extract_digits(match)) <= 19:
        return False
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


# The patterns skip long non-matching runs in one step to avoid quadratic search time.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+|[A-Za-z0-9._%+-]{32,}",
        lambda match: "@" in match[0],
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
    ),
    Detector("card", "[0-9]([ -]?[0-9]){11}", "[0-9](?:[ -]?[0-9]+)*", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
)
BASE_KINDS = [detector.kind for detector in DETECTORS]

_MENTION_SCHEMA = pa.schema(
    {**SPAN_FIELDS, "entity": pa.int64(), "terms": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class Disclosure:
    """Thresholds for flagging a term as disclosing an entity.

    A term is flagged if it discloses at least a fraction ``max_share`` of an entity's information.
    The two co-occur when a document contains both. Any rare word co-occurs with something, so a
    pair counts only if its p-value is at most ``max_chance`` (Fisher's exact test).
    """

    max_share: float = 0.9
    max_chance: float = 0.001


def find_personal_data(docs: DataFrame, config: Disclosure = Disclosure()) -> DataFrame:
    """Add ``spans`` for every entity and disclosing ``term``, each with a ``replacement``.

    Duplicate rows get the same spans. Every row counts as a document, including duplicates.
    """
    texts = select_keyed_texts(docs)
    mentions = stored(_extract_mentions(texts), "mentions")
    flagged_terms = stored(
        disclosing_terms(texts, mentions, config), "disclosing-terms"
    )
    placeholder = F.concat(F.lit("["), "kind", F.lit("]")).alias("replacement")
    spans = mentions.select(*SPAN_FIELDS, placeholder)
    if not flagged_terms.isEmpty():
        terms = broadcast_if_small(flagged_terms)
        generalised = F.when(
            F.col("class_share").isNull(), F.concat("letters", F.lit("…"))
        )
        occurrences = (
            _find_term_occurrences(texts, _build_bloom_filter(flagged_terms))
            .join(terms, "term", "left_semi")
            .join(terms.toDF("class", "class_share"), "class", "left")
            .withColumns({"rank": F.lit(len(DETECTORS)), "kind": F.lit("term")})
        )
        spans = spans.union(
            occurrences.select(*SPAN_FIELDS, F.coalesce(generalised, placeholder))
        )
    return attach_spans(docs, spans)


def sanitise(docs: DataFrame, config: Disclosure = Disclosure()) -> DataFrame:
    """Run :func:`find_personal_data` and replace every span in ``text``, preserving nulls."""
    annotated = find_personal_data(docs, config)
    return annotated.withColumn("text", replace_spans(F.col("text"), F.col("spans")))


def disclosing_terms(
    texts: DataFrame, mentions: DataFrame, config: Disclosure
) -> DataFrame:
    """Return the hash of each flagged ``term`` or prefix, and the ``share`` that it discloses."""
    total = texts.count()
    terms = mentions.select("text_key", "terms").dropna().dropDuplicates(["text_key"])
    terms = terms.select("text_key", F.explode("terms").alias("term"))
    bloom_filter = _build_bloom_filter(
        mentions.select(F.explode("terms").alias("term"))
    )
    # Co-occurrences cannot exceed the lower document frequency, so it is safe to prune on it.
    can_disclose = (
        _disclosure_ratio(F.least("with_term", "with_entity"), total)
        >= config.max_share
    )
    return (
        terms.join(
            broadcast_if_small(_compute_document_frequencies(texts, bloom_filter)),
            "term",
        )
        .join(broadcast_if_small(_group_entities(mentions)), "text_key")
        .where(can_disclose)
        .groupBy("group", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("both"))
        .withColumn("share", _disclosure_ratio(F.col("both"), total))
        .where(F.col("share") >= config.max_share)
        .where(_cooccurrence_p_value(total) <= config.max_chance)
        .groupBy("term")
        .agg(F.max("share").alias("share"))
    )


def _group_entities(mentions: DataFrame) -> DataFrame:
    """Return one row per distinct text and entity ``group``, with the text's number of ``copies``.

    Entities that occur in exactly the same texts have the same co-occurrence counts with any term.
    They are grouped so that a long list of addresses is joined with its words only once.
    """
    text_entities = mentions.groupBy("text_key", "entity", "start").agg(
        F.count("*").alias("copies")
    )
    text_entities = stored(text_entities.drop("start").distinct(), "entities")
    groups = text_entities.groupBy("entity").agg(
        F.bit_xor("text_key").alias("group"), F.sum("copies").alias("with_entity")
    )
    return (
        text_entities.join(broadcast_if_small(groups), "entity")
        .drop("entity")
        .distinct()
    )


def _disclosure_ratio(both: Column, total: int) -> Column:
    """Return the fraction of an entity's information that a term discloses.

    ``both`` is the number of documents in which they co-occur.
    """
    information = F.log(total / F.col("with_entity"))
    return F.try_divide(information + F.log(both / F.col("with_term")), information)


def _cooccurrence_p_value(total: int) -> Column:
    """Return the probability that an independent term and entity share >= ``both`` documents."""

    @F.arrow_udf("double")
    def p_value(both: pa.Array, with_term: pa.Array, with_entity: pa.Array) -> pa.Array:
        counts = (column.to_pylist() for column in (both, with_term, with_entity))
        return pa.array(
            map(cache(partial(_hypergeometric_upper_tail, total)), *counts),
            pa.float64(),
        )

    return p_value("both", "with_term", "with_entity")


def _hypergeometric_upper_tail(
    total: int, both: int, with_term: int, with_entity: int
) -> float:
    """Return the hypergeometric tail probability P(X >= ``both``).

    Assumes that ``both`` is above the mean, so the summands decrease and the sum can stop early.
    """

    def log_comb(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    tail = 0.0
    for overlap in range(both, min(with_term, with_entity) + 1):
        log_count = log_comb(with_entity, overlap) + log_comb(
            total - with_entity, with_term - overlap
        )
        pmf = math.exp(log_count - log_comb(total, with_term))
        if tail + pmf == tail:
            break
        tail += pmf
    return tail


def _truncate_to_prefixes(words: TokenizedBatch) -> TokenizedBatch:
    """Truncate each word to its first ``TERM_PREFIX_LENGTH`` characters."""
    ends = words.starts
    for _ in range(TERM_PREFIX_LENGTH):
        ends = np.minimum(ends + _UTF8_CHAR_LENGTHS[words.data[ends]], words.ends)
    return words._replace(ends=ends)


def _hash_terms_and_prefixes(words: TokenizedBatch) -> tuple[RaggedArray, RaggedArray]:
    prefixes = _truncate_to_prefixes(words).hashes()
    return words.hashes(), RaggedArray(mix(prefixes.values), prefixes.bounds)


def _byte_to_char_offsets(
    words: TokenizedBatch, row_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in a batch to character offsets within the texts at ``row_idx``."""
    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    char_starts = words.text_starts - continuations.searchsorted(words.text_starts)
    return (
        offsets - continuations.searchsorted(offsets) - char_starts[row_idx]
    ).astype(np.int32)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return the span and entity hash of each mention.

    Only a text's first mention in a batch has ``terms``, which lists its term and prefix hashes.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            mentions = list(detect_spans(batch, DETECTORS))
            _, first_idx = np.unique(
                [span["text_key"] for _, span, _ in mentions], return_index=True
            )
            row_idx = np.array([mentions[i][0] for i in first_idx], np.int64)
            terms, prefixes = _hash_terms_and_prefixes(
                tokenize_without_punctuation(batch["text"].take(row_idx))
            )
            for row, i in enumerate(first_idx):
                hashes = np.union1d(terms.run(row), prefixes.run(row))
                mentions[i][1]["terms"] = hashes.view(np.int64)
            for _, span, match in mentions:
                normalised = (
                    _extract_digits(match)
                    if span["kind"] in ("card", "phone")
                    else match[0].lower()
                )
                span["entity"] = (
                    xxhash.xxh3_64_intdigest(f"{span['kind']}:{normalised}".encode())
                    >> 1
                )
            yield pa.RecordBatch.from_pylist(
                [span for _, span, _ in mentions], _MENTION_SCHEMA
            )

    return texts.mapInArrow(scan, from_arrow_schema(_MENTION_SCHEMA))


def _build_bloom_filter(terms: DataFrame) -> np.ndarray:
    """Build a size-capped, single-hash Bloom filter; a later join removes its false positives."""
    n_bits = min(1 << (1024 * terms.count() + 64).bit_length(), _MAX_BLOOM_FILTER_BITS)
    slots = terms.select(F.col("term").bitwiseAND(n_bits - 1).cast("int").alias("slot"))
    packed = slots.groupBy(F.expr("slot div 64")).agg(
        F.expr("bit_or(shiftleft(1L, slot % 64))")
    )
    indices, bitmasks = (column.to_numpy() for column in packed.toArrow())
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[indices] = bitmasks
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, terms: np.ndarray) -> np.ndarray:
    slots = terms.view(np.int64) & (64 * len(bloom_filter) - 1)
    return (bloom_filter[slots >> 6] >> (slots & 63) & 1).astype(bool)


def _compute_document_frequencies(
    texts: DataFrame, bloom_filter: np.ndarray
) -> DataFrame:
    """Count the documents containing each term or prefix that passes the Bloom filter."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for hashes in _hash_terms_and_prefixes(
                tokenize_without_punctuation(batch["text"])
            ):
                hits = (
                    hashes.where(_might_contain(bloom_filter, hashes.values))
                    .distinct()
                    .values.view(np.int64)
                )
                yield pa.record_batch(
                    [*np.unique(hits, return_counts=True)], ["term", "documents"]
                )

    counts = texts.select("text").mapInArrow(
        count_documents, "term bigint, documents bigint"
    )
    return counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _exclude_entity_words(
    batch: pa.RecordBatch, words: TokenizedBatch
) -> TokenizedBatch:
    """Drop words inside an entity span, since they are replaced along with the entity."""
    row_idx = words.text_starts.searchsorted(words.starts, "right") - 1
    unique_rows = np.unique(row_idx)
    span_ends = np.zeros(len(words.data), np.int64)
    for i, span, _ in detect_spans(batch.take(unique_rows), DETECTORS):
        start, end = words.text_starts[unique_rows[i]] + (span["start"], span["end"])
        span_ends[start] = max(span_ends[start], end)
    char_offsets = _byte_to_char_offsets(
        words, row_idx, np.stack([words.starts, words.ends])
    )
    starts, ends = words.text_starts[row_idx] + char_offsets
    is_outside = np.maximum.accumulate(span_ends)[starts] < ends
    return words._replace(starts=words.starts[is_outside], ends=words.ends[is_outside])


def _find_term_occurrences(texts: DataFrame, bloom_filter: np.ndarray) -> DataFrame:
    """Find each word that passes the Bloom filter, with its prefix hash in ``class``.

    ``letters`` holds the prefix, or null if the prefix is the whole word.
    """

    def locate_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = tokenize_without_punctuation(batch["text"])
            is_hit = _might_contain(bloom_filter, words.hashes().values)
            words = words._replace(starts=words.starts[is_hit], ends=words.ends[is_hit])
            words = _exclude_entity_words(batch, words)
            terms, prefixes = _hash_terms_and_prefixes(words)
            row_idx, offsets = terms.owners(), zip(
                words.starts, _truncate_to_prefixes(words).ends, words.ends
            )
            prefix_bytes = [
                words.data[start:prefix_end].tobytes() if prefix_end < end else None
                for start, prefix_end, end in offsets
            ]
            columns = {
                **{name: batch[name].take(row_idx) for name in ROW_KEY},
                "start": _byte_to_char_offsets(words, row_idx, words.starts),
                "end": _byte_to_char_offsets(words, row_idx, words.ends),
                "term": terms.values.view(np.int64),
                "class": prefixes.values.view(np.int64),
                "letters": pa.array(prefix_bytes, pa.string()),
            }
            yield pa.record_batch(columns)

    span_schema = "id_key bigint, text_key bigint, start int, end int"
    return texts.mapInArrow(
        locate_terms, f"{span_schema}, term bigint, class bigint, letters string"
    )
