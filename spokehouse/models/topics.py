"""Topic modelling for social posts."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.words import words
from spokehouse.operators.posts import filter_non_blank
from spokehouse.session import stored

WORD_SLOTS = 1 << 17
NUM_TOP_WORDS = 8

_FOLD_IN_STEPS = 10
_SMOOTHING = 1e-4

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def assign_dominant_topics(
    posts_df: DataFrame, topics: int = 8, steps: int = 15, seed: int = 1
) -> DataFrame:
    """Return each non-blank post's dominant topic, with that topic's proportion and top words.

    Posts that contain only stop words get a null topic.
    """
    corpus_df = extract_content_words(posts_df)
    word_topic_counts = fit_topics(corpus_df, topics, steps, seed)
    likelihoods = _word_likelihoods(word_topic_counts)

    @F.arrow_udf("array<double>")
    def infer_topics(buckets: pa.Array) -> pa.Array:
        doc_topic_probs, _ = _infer_topic_distributions(buckets, likelihoods)
        return pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1) * topics, doc_topic_probs.ravel()
        )

    topic_share = F.nullif(F.array_max("mix"), F.lit(0.0))
    topic_no = F.array_position("mix", topic_share).cast("int")
    return corpus_df.withColumn(
        "mix", infer_topics.asNondeterministic()("slots")
    ).select(
        "post_id",
        topic_no.alias("topic_no"),
        topic_share.alias("topic_share"),
        F.get(
            F.lit(_top_topic_words(word_topic_counts, corpus_df)), topic_no - 1
        ).alias("topic_words"),
    )


def extract_content_words(posts_df: DataFrame) -> DataFrame:
    """Return each post's ``words`` without stop words, and their hash buckets in ``slots``."""
    tokenized_df = filter_non_blank(posts_df).select(
        "post_id", words(F.col("tweet_text")).alias("all_words")
    )
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    )
    buckets = F.transform("words", lambda word: F.pmod(F.hash(word), F.lit(WORD_SLOTS)))
    corpus_df = remover.transform(tokenized_df).select(
        "post_id", "words", buckets.alias("slots")
    )
    return stored(corpus_df, "words")


def fit_topics(corpus_df: DataFrame, topics: int, steps: int, seed: int) -> np.ndarray:
    """Fit probabilistic latent semantic analysis and return expected counts per bucket and topic.

    Each expectation-maximisation step uses every word of every post, including repeats.
    Feature hashing bounds the model size without truncating the vocabulary.
    """
    word_topic_counts = np.random.default_rng(seed).gamma(2, size=(WORD_SLOTS, topics))
    for _ in range(steps):
        word_topic_counts = _expected_counts(
            corpus_df, _word_likelihoods(word_topic_counts)
        )
    return word_topic_counts


def _word_likelihoods(word_topic_counts: np.ndarray) -> np.ndarray:
    smoothed = word_topic_counts + _SMOOTHING
    return (smoothed / smoothed.sum(axis=0)).astype(np.float32)


def _infer_topic_distributions(
    buckets: pa.Array, likelihoods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Infer per-post and per-token topic distributions, holding the word likelihoods fixed."""
    doc_lengths = buckets.value_lengths().to_numpy()
    doc_offsets = (np.cumsum(doc_lengths) - doc_lengths)[doc_lengths > 0]
    token_likelihoods = likelihoods[buckets.flatten()]
    doc_topic_probs = (
        np.zeros((len(doc_lengths), likelihoods.shape[1])) + (doc_lengths > 0)[:, None]
    )
    for _ in range(_FOLD_IN_STEPS):
        token_topic_probs = token_likelihoods * np.repeat(
            doc_topic_probs, doc_lengths, axis=0
        )
        token_topic_probs /= token_topic_probs.sum(axis=1, keepdims=True)
        doc_topic_probs[doc_lengths > 0] = (
            np.add.reduceat(token_topic_probs, doc_offsets)
            / doc_lengths[doc_lengths > 0, None]
        )
    return doc_topic_probs, token_topic_probs


def _expected_counts(corpus_df: DataFrame, likelihoods: np.ndarray) -> np.ndarray:
    topic_cols = [f"theme_{i}" for i in range(likelihoods.shape[1])]

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, token_topic_probs = _infer_topic_distributions(
                batch["slots"], likelihoods
            )
            buckets, inverse_indices = np.unique(
                batch["slots"].flatten(), return_inverse=True
            )
            topic_sums = (
                np.bincount(inverse_indices, probs).astype(float)
                for probs in token_topic_probs.T
            )
            yield pa.record_batch([buckets, *topic_sums], ["slot", *topic_cols])

    schema = ", ".join(
        ["slot int", *(f"{topic_col} double" for topic_col in topic_cols)]
    )
    totals_df = (
        corpus_df.select("slots")
        .mapInArrow(run_e_step, schema)
        .groupBy("slot")
        .sum(*topic_cols)
    )
    buckets, *topic_sums = (column.to_numpy() for column in totals_df.toArrow())
    word_topic_counts = np.zeros(likelihoods.shape)
    word_topic_counts[buckets] = np.stack(topic_sums, axis=1)
    return word_topic_counts


def _top_topic_words(word_topic_counts: np.ndarray, corpus_df: DataFrame) -> list[str]:
    """Return each topic's top words as a space-separated string.

    Hash buckets are ranked by weight times exclusivity and labelled with their most frequent word.
    """
    relevance = (
        word_topic_counts
        * word_topic_counts
        / np.maximum(word_topic_counts.sum(axis=1, keepdims=True), 1)
    )
    top_buckets = np.argsort(-relevance, axis=0)[:NUM_TOP_WORDS].T.tolist()
    word_by_bucket = dict(
        corpus_df.selectExpr("inline(arrays_zip(slots, words)) AS (slot, word)")
        .where(F.col("slot").isin(sum(top_buckets, [])))
        .groupBy("slot")
        .agg(F.mode("word", deterministic=True))
        .collect()
    )
    return [
        " ".join(
            word_by_bucket[bucket] for bucket in buckets if bucket in word_by_bucket
        )
        for buckets in top_buckets
    ]
