"""A quality classifier that feeds random-indexing word vectors, pooled per text, to a small network.

Random indexing (Sahlgren, 2005) gives each word a sparse random index vector, and represents a word
as the sum of its neighbours' index vectors. The sums cover the whole corpus, including unlabelled
documents. Words are hashed into a fixed number of slots, so none is out of vocabulary and the table
size is bounded. Rare words have little context, so each word also gets a vector for its suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.frames import sanitize_text
from spokehouse.llm.hashing import (
    RaggedArray,
    cuts,
    slice_batches,
    mix,
    tokenize_on_whitespace,
    hash_to_slot,
    is_run_start,
)
from spokehouse.llm.network import Network, fit_network

WORD_SLOTS = 1 << 15
SUFFIX_SLOTS = 1 << 13
EMBEDDING_DIM = 32
MAX_TRAINING_ROWS = 40_000

_SUFFIX_BYTES = 2
_NON_ZEROS = 2
_PAGES = 256


@dataclass(frozen=True)
class QualityModel:
    """An embedding table for word and suffix slots, and the network that scores pooled vectors."""

    vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed from the full text alone."""

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            features = np.concatenate(
                [pool_embeddings(texts[chunk], self.vectors) for chunk in cuts(texts)]
            )
            return pa.array(self.network.probabilities(features))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the score.
        return docs.withColumn(
            "score", predict_proba.asNondeterministic()(sanitize_text())
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit word vectors on all ``docs``, and a network on ``doc_id`` and ``label`` (0 or 1).

    The network is fitted on at most ``max_training_rows`` labelled documents, sampled by a hash of
    their id. Null ids and labels are ignored, and multiple labels for an id are averaged. If there
    are no labels, every text scores 0.5.
    """
    vectors = fit_word_vectors(docs)
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    sample = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id")).limit(max_training_rows)

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            row.tobytes()
            for chunk in cuts(texts)
            for row in pool_embeddings(texts[chunk], vectors)
        )

    rows = (
        docs.select("doc_id", sanitize_text())
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32)
    n_features = pool_embeddings(pa.array([""]), vectors).shape[1]
    return QualityModel(
        vectors, fit_network(features.reshape(-1, n_features), rows["label"].to_numpy())
    )


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return each slot's unit-length context vector, or zero if its words have no neighbours.

    Each task accumulates one table of integers, and the tables are summed by page in a shuffle, so
    the result is independent of partitioning.
    """

    def accumulate_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((WORD_SLOTS + SUFFIX_SLOTS) * EMBEDDING_DIM, np.int32)
        for batch in slice_batches(batches):
            words, slot_arrays = _hash_words_to_slots(batch["text"])
            right_idx = np.flatnonzero(~is_run_start(words.owners()))
            for side, (word_idx, neighbour_idx) in enumerate(
                [(right_idx, right_idx - 1), (right_idx - 1, right_idx)]
            ):
                row_offsets = [slots[word_idx] * EMBEDDING_DIM for slots in slot_arrays]
                context = words.values[neighbour_idx]
                for i in range(_NON_ZEROS):
                    hashes = mix(context, side * _NON_ZEROS + i)
                    dims = hash_to_slot(hashes, EMBEDDING_DIM)
                    signs = (hashes.astype(np.int32) & 2) - 1
                    for offsets in row_offsets:
                        np.add.at(sums, offsets + dims, signs)
        pages = pa.ListArray.from_arrays(
            np.arange(_PAGES + 1) * (len(sums) // _PAGES), sums
        )
        yield pa.record_batch({"page": np.arange(_PAGES), "sums": pages})

    def sum_pages(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
            for batch in batches
        )
        total = sum(
            partial_sum.sum(axis=0, dtype=np.int64) for partial_sum in partial_sums
        )
        yield pa.record_batch({"page": [key[0].as_py()], "sums": [total]})

    pages = (
        docs.select(sanitize_text())
        .mapInArrow(accumulate_contexts, "page bigint, sums array<int>")
        .groupBy("page")
        .applyInArrow(sum_pages, "page bigint, sums array<bigint>")
        .toArrow()
    )
    vectors = np.zeros((WORD_SLOTS + SUFFIX_SLOTS, EMBEDDING_DIM), np.float32)
    for page, sums in zip(pages["page"].to_pylist(), pages["sums"]):
        vectors.reshape(_PAGES, -1)[page] = sums.values
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_embeddings(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word and suffix vectors into one row of features."""
    words, slot_arrays = _hash_words_to_slots(texts)
    pooled = (
        _pool_half(RaggedArray(slots, words.bounds), vectors) for slots in slot_arrays
    )
    return np.hstack([*pooled, np.log1p(words.sizes())[:, None]], dtype=np.float32)


def _hash_words_to_slots(
    texts: pa.Array,
) -> tuple[RaggedArray, tuple[np.ndarray, np.ndarray]]:
    """Return each word's hash, and the embedding table rows for the word and its suffix."""
    tokens = tokenize_on_whitespace(texts)
    words = tokens.hashes()
    suffixes = tokens._replace(
        starts=np.maximum(tokens.starts, tokens.ends - _SUFFIX_BYTES)
    ).hashes()
    suffix_slots = WORD_SLOTS + hash_to_slot(suffixes.values, SUFFIX_SLOTS)
    return words, (hash_to_slot(words.values, WORD_SLOTS), suffix_slots)


def _pool_half(slots: RaggedArray, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean vector, its norm, and its rates of distinct slots and slot changes."""
    n_texts = len(slots.sizes())
    row_idx = slots.owners()
    keys = row_idx * len(vectors) + slots.values
    run_counts = np.bincount(row_idx[is_run_start(keys)], minlength=n_texts)
    keys, counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(keys, np.arange(n_texts + 1) * len(vectors))
    unique_slots = RaggedArray(keys % len(vectors), bounds)
    weights = RaggedArray(counts.astype("f"), bounds)
    sums = np.array(
        [
            weights.run(i) @ vectors.take(unique_slots.run(i), axis=0)
            for i in range(n_texts)
        ]
    )
    totals = np.column_stack(
        [sums, np.linalg.norm(sums, axis=1), unique_slots.sizes(), run_counts]
    )
    return totals / np.maximum(slots.sizes(), 1)[:, None]
