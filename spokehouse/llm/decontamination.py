"""Detect short benchmark items inside long documents using MinHash containment search.

An item's Jaccard similarity to a long document is tiny even when it is fully contained. So, as in
LSH Ensemble (Zhu et al., 2016), items are partitioned by size. For each partition, a document is
split into spans no longer than the smallest item, and every span is MinHashed. If the document has
an item's minimum shingle, that is also its span's minimum with probability at least 1/2. Items that
share a MinHash value with any span are verified by exact containment in the full document.

Items that start with the same instruction share MinHash values, creating hot keys: a document that
contains the instruction would have to be verified against all of them. These items use prefix
filtering instead: enough of their rarest shingles are indexed that any leak must contain one.

Items shorter than a shingle are matched exactly against the document's n-grams of the same length.
So are items in scripts without spaces, where each character is treated as a token.

The index is shipped to the executors, so documents are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.frames import wrap_rows, sanitize_text
from spokehouse.llm.hashing import (
    RaggedArray,
    RollingHash,
    tokenize_without_punctuation,
    cuts,
    mix,
    positions_within_runs,
    shingles,
)
from spokehouse.session import stored

MAX_INDEX_BYTES = 64 * 1024 * 1024

_HOT_KEY_MIN_ITEMS = 16
_LEAKS_TYPE = "array<struct<containment double, item_id bigint>>"
_OUTPUT_COLUMNS = ("contaminated", "leaks")
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ーｰ\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}]"
)


@dataclass(frozen=True)
class Containment:
    """A document leaks an item if it contains at least a ``threshold`` fraction of its shingles.

    The false negative probability is at most ``max_miss`` for such a pair, and less than
    ``max_miss`` squared for a fully contained item.
    """

    threshold: float = 0.5
    width: int = 5
    max_miss: float = 1e-4

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.max_miss < 1 and self.width > 0):
            raise ValueError(f"Not a usable search: {self}")

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per hash function needed to satisfy ``max_miss``."""
        num_hashes = math.ceil(
            math.log(self.max_miss) / math.log(1 - self.threshold / 2)
        )
        return mix(np.arange(num_hashes, dtype=np.uint64)) | np.uint64(1)

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Compute each text's shingle hashes, ignoring case and punctuation."""
        return shingles(_hash_words(texts), self.width)


class InvertedIndex:
    """Maps 64-bit keys to items, with a bitmap prefilter that quickly rejects most absent keys."""

    def __init__(self, keys: np.ndarray, items: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = items[order].astype(np.int32)
        self.occupied = np.zeros(1 << min((256 * len(keys)).bit_length(), 25), bool)
        self.occupied[self._slots(keys)] = True

    def matches(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``keys`` and the item for each match."""
        hits = np.flatnonzero(self.occupied[self._slots(keys)])
        starts = self.keys.searchsorted(keys[hits])
        counts = self.keys.searchsorted(keys[hits], "right") - starts
        return (
            np.repeat(hits, counts),
            self.items[np.repeat(starts, counts) + positions_within_runs(counts)],
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.occupied) - 1)


class ExactMatchIndex:
    """Finds exact matches by locating an item's prefix, then looking up the full-length n-gram."""

    def __init__(self, texts: pa.Array, items: np.ndarray, width: int) -> None:
        tokens = _hash_tokens(texts.take(items))
        non_empty = np.flatnonzero(tokens.sizes())
        hasher = RollingHash(tokens.values)
        starts = tokens.bounds[non_empty]
        sizes = tokens.sizes()[non_empty]
        widths = np.minimum(sizes, width)
        prefixes = np.stack([hasher.at(starts, widths), sizes.astype(np.uint64)])
        self.partitions = np.unique(widths).tolist()
        self.sizes_by_opening = InvertedIndex(*np.unique(prefixes, axis=1))
        self.by_run = InvertedIndex(hasher.at(starts, sizes), items[non_empty])

    def matches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item indices of the exact matches in each size partition."""
        if not self.partitions:
            return
        tokens = _hash_tokens(texts)
        hasher = RollingHash(tokens.values)
        remaining = tokens.bounds[tokens.owners() + 1] - np.arange(len(tokens.values))
        for width in self.partitions:
            starts = np.flatnonzero(remaining >= width)
            hits, sizes = self.sizes_by_opening.matches(hasher.at(starts, width))
            in_bounds = sizes <= remaining[starts[hits]]
            starts = starts[hits[in_bounds]]
            sizes = sizes[in_bounds]
            ngrams = RaggedArray(
                hasher.at(starts, sizes), starts.searchsorted(tokens.bounds)
            ).distinct()
            hits, items = self.by_run.matches(ngrams.values)
            yield ngrams.owners()[hits], items


class ItemIndex:
    """Index of benchmark items' shingle sets and MinHash values, partitioned by item size."""

    def __init__(self, items: pa.Table, config: Containment) -> None:
        self.search = config
        self.ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        is_short = _hash_words(texts).sizes() < config.width
        self.quotations = ExactMatchIndex(
            texts, np.flatnonzero(is_short | _has_unspaced_script(texts)), config.width
        )
        shingle_sets = config.shingles(texts).distinct()
        self.sets = shingle_sets.where(~is_short[shingle_sets.owners()])
        non_empty = np.flatnonzero(self.sets.sizes())
        values = self.sets.values
        starts = self.sets.bounds[non_empty]
        multipliers = config.multipliers()
        minhashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        has_hot_key = (_frequencies(minhashes) >= _HOT_KEY_MIN_ITEMS).any(axis=0)
        minhash_items = non_empty[~has_hot_key]
        self.spans = 1 << np.maximum(np.frexp(self.sets.sizes())[1] - 1, 0)
        self.partitions = np.unique(self.spans[minhash_items]).tolist()
        self.by_minimum = InvertedIndex(
            minhashes[:, ~has_hot_key].ravel(), np.tile(minhash_items, len(minhashes))
        )
        self.by_shingle = InvertedIndex(*self._rarest_shingles(non_empty[has_hot_key]))

    def candidates(self, doc_shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (text, item) pairs to verify, given the texts' shingles."""
        positions, items = self.by_shingle.matches(doc_shingles.values)
        shingle_pairs = doc_shingles.bounds.searchsorted(positions, "right") - 1, items
        return np.divmod(
            self._packed([shingle_pairs, *self._equal_minima(doc_shingles)]),
            len(self.ids) + 1,
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the items leaked by each text, with their containment scores."""
        doc_shingles = self.search.shingles(texts)
        exact_pairs = self._packed(self.quotations.matches(texts))
        pairs = np.union1d(exact_pairs, self._packed([self.candidates(doc_shingles)]))
        rows, items = np.divmod(pairs, len(self.ids) + 1)
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        containment = np.ones(len(rows))
        unverified = RaggedArray(np.arange(len(rows)), bounds).where(
            ~np.isin(pairs, exact_pairs)
        )
        for row in np.flatnonzero(unverified.sizes()):
            doc_hashes = np.sort(doc_shingles.run(row))
            for pair in unverified.run(row):
                item_hashes = self.sets.run(items[pair])
                containment[pair] = np.mean(
                    doc_hashes.take(doc_hashes.searchsorted(item_hashes), mode="clip")
                    == item_hashes
                )
        is_leak = containment >= self.search.threshold
        leak_scores = RaggedArray(containment, bounds).where(is_leak)
        fields = [leak_scores.values, self.ids.take(items[is_leak])]
        leaks = pa.StructArray.from_arrays(fields, ["containment", "item_id"])
        return pa.ListArray.from_arrays(leak_scores.bounds, leaks)

    def _packed(self, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Encode each (text, item) pair as one integer, then sort and deduplicate."""
        packed = (rows * (len(self.ids) + 1) + items for rows, items in pairs)
        return np.unique(np.concatenate([np.empty(0, np.int64), *packed]))

    def _rarest_shingles(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's rarest shingles (one more than a leak can omit) with their item indices."""
        item_indices = self.sets.owners()
        sizes = self.sets.sizes()
        rarest_first = self.sets.values[
            np.lexsort((_frequencies(self.sets.values), item_indices))
        ]
        remaining_fraction = (
            sizes[item_indices] - positions_within_runs(sizes)
        ) / sizes[item_indices]
        in_prefix = np.isin(item_indices, items) & (
            remaining_fraction >= self.search.threshold
        )
        return rarest_first[in_prefix], item_indices[in_prefix]

    def _equal_minima(
        self, doc_shingles: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size partition, yield the texts and items that share a MinHash value in any span."""
        if not self.partitions:
            return
        sizes = doc_shingles.sizes()
        span_size = self.partitions[0]
        counts = -(-sizes // span_size)
        rows = np.repeat(np.arange(len(sizes)), counts)
        positions = positions_within_runs(counts)
        # Pad each text's last span by repeating its last shingle.
        offsets = np.minimum(
            positions * span_size + np.arange(span_size)[:, None], sizes[rows] - 1
        )
        spans = doc_shingles.values[doc_shingles.bounds[rows] + offsets]
        minhashes = np.stack(
            [
                (spans * multiplier).min(axis=0)
                for multiplier in self.search.multipliers()
            ],
            axis=1,
        )
        while span_size <= self.partitions[-1]:
            if span_size in self.partitions:
                hits, items = self.by_minimum.matches(minhashes.ravel())
                in_partition = self.spans[items] == span_size
                yield rows[hits[in_partition] // minhashes.shape[1]], items[
                    in_partition
                ]
            left = np.flatnonzero(positions % 2 == 0)
            right = left + (positions[left] + 1 < counts[rows[left]])
            minhashes = np.minimum(minhashes[left], minhashes[right])
            rows = rows[left]
            positions = positions[left] // 2
            counts = -(-counts // 2)
            span_size = 2 * span_size


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: Containment = Containment(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array sorted by descending containment.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Items shorter than a shingle match only
    in full. Null texts and texts without words never match on either side, duplicate items count
    once, and each row of ``docs`` is evaluated independently.

    If the index would exceed ``max_index_bytes``, the benchmark is processed in blocks. This scans
    the texts once per block and joins the leaks back to them, with the same result.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text()
    ).distinct()
    items = stored(items, "benchmark")
    # Each shingle takes at least 2 bytes of text, 8 bytes in its set and 12 bytes as a posting.
    index_bytes = 10 * F.octet_length("text").cast("bigint") + 12 * len(
        config.multipliers()
    )
    num_blocks = (items.agg(F.sum(index_bytes)).first()[0] or 0) // max_index_bytes + 1
    df = wrap_rows(docs, _OUTPUT_COLUMNS, digest=F.md5(sanitize_text()))
    if num_blocks == 1:
        df = df.withColumn("leaks", _build_leaks_column(items, config))
    else:
        df = df.join(_search_in_blocks(df, items, config, num_blocks), "digest", "left")
        df = df.withColumn("leaks", F.coalesce("leaks", F.array()))
    return df.select(
        "row.*",
        (F.size("leaks") > 0).alias("contaminated"),
        F.sort_array(F.array_distinct("leaks"), asc=False).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Containment = Containment()
) -> DataFrame:
    """Drop rows that leak a benchmark item, preserving the input columns."""
    flagged_df = find_leaks(wrap_rows(docs, [], text=F.col("text")), benchmark, config)
    return flagged_df.where("not contaminated").select("row.*")


def _hash_words(texts: pa.Array) -> RaggedArray:
    """Hash words, ignoring case and punctuation. Case folding requires mapping ß to ss."""
    return tokenize_without_punctuation(pc.replace_substring(texts, "ß", "ss")).hashes()


def _hash_tokens(texts: pa.Array) -> RaggedArray:
    """Like :func:`_hash_words`, but split unspaced scripts by character and drop their punctuation."""
    cleaned = pc.replace_substring_regex(texts, r"[^\P{P}\x00-\x7F]", " ")
    return _hash_words(
        pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _has_unspaced_script(texts: pa.Array) -> np.ndarray:
    """Return a boolean mask of the texts that use a script written without spaces."""
    return np.asarray(
        pc.match_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN).fill_null(False)
    )


def _frequencies(values: np.ndarray) -> np.ndarray:
    """Return each element's occurrence count, in the same shape as ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse].reshape(values.shape)


def _search_in_blocks(
    df: DataFrame, items: DataFrame, config: Containment, num_blocks: int
) -> DataFrame:
    """Return the ``leaks`` per contaminated ``digest``. Document texts are never materialized."""

    def search_block(block: int) -> DataFrame:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        flagged_df = df.withColumn("leaks", _build_leaks_column(block_items, config))
        return stored(
            flagged_df.select("digest", F.explode("leaks").alias("leak")), "leaks"
        )

    leaks_df = reduce(DataFrame.union, map(search_block, range(num_blocks)))
    return stored(
        leaks_df.groupBy("digest").agg(F.collect_set("leak").alias("leaks")), "leaks"
    )


def _build_leaks_column(items: DataFrame, config: Containment) -> Column:
    index = ItemIndex(items.toArrow(), config)

    @F.arrow_udf(_LEAKS_TYPE)
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([index.leaks(texts[chunk]) for chunk in cuts(texts)])

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on the result.
    return detect_leaks.asNondeterministic()(sanitize_text("row.text"))
