"""Test that the quality classifier learns from text alone and outputs calibrated probabilities."""

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm.hashing import tokenize_on_whitespace, hash_to_slot
from spokehouse.llm.network import calibrate_temperature, fit_network
from spokehouse.llm.quality_model import WORD_SLOTS, fit_quality_model, fit_word_vectors
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABEL_SCHEMA = "doc_id bigint, label int"


def test_words_with_identical_contexts_get_identical_vectors(spark):
    texts = [
        "the cat sleeps",
        "a cat eats",
        "the dog sleeps",
        "a dog eats",
        "to run fast",
    ]
    vectors = fit_word_vectors(documents(spark, texts))
    slots = hash_to_slot(
        tokenize_on_whitespace(pa.array(["cat dog run"])).hashes().values, WORD_SLOTS
    )
    cat, dog, run = vectors[slots]
    assert cat @ dog == pytest.approx(1) and abs(cat @ run) < 0.6
    assert np.array_equal(
        vectors, fit_word_vectors(documents(spark, texts, partitions=1))
    )


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    network = fit_network(
        features[:8000], (rng.random(8000) < true_probs[:8000]).astype(float)
    )
    assert (
        np.abs(network.probabilities(features[8000:]) - true_probs[8000:]).mean() < 0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert calibrate_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_are_probabilities_and_match_for_identical_texts(spark):
    # Every third text is synthetic spam.
    texts = [
        generate_text(n) if n % 3 else "buy cheap pills now " * (20 + n % 9)
        for n in range(240)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(180)] + [
        (1, 1),
        (None, 0),
        (4, None),
        (9999, 0),
    ]
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS)
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_training_rows=120
    )
    scores = dict(collect_rows(model.score(docs_df).drop("text")))
    assert [scores[n] > 0.5 for n in range(180, 240)] == [
        n % 3 > 0 for n in range(180, 240)
    ]
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == pytest.approx(scores[9]) and scores[240] == pytest.approx(
        scores[241]
    )


def test_scores_default_to_half_without_labels(spark):
    docs_df = documents(spark, [generate_text(1), None])
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert_rows_equal(model.score(docs_df).drop("text"), [(0, 0.5), (1, 0.5)])
