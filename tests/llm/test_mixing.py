"""Test that temperature mixing respects the target entropy, epoch limit and per-source budgets."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm.mixing import Temperature, choose_exponent, mix_sources
from tests.helpers import assert_rows_equal, collect_rows

DOC_COUNTS_BY_SOURCE = {"web": 3000, "books": 500, None: 120, "": 30}
MIXING_TARGET = Temperature(target_bits=1.5, max_epochs=20, block_tokens=400)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    sources = [
        source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
    ]
    rows = [
        (doc_id, source, "w " * rng.randint(1, 40))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, "mute", None), (-2, "mute", " "), (None, "web", "w")]
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string")


@pytest.fixture(scope="module")
def drawn(docs):
    return mix_sources(docs, MIXING_TARGET).collect()


def sum_tokens_by_source(rows):
    totals = Counter()
    for row in rows:
        totals[row.source] += len((row.text or "").split())
    return +totals


def test_weights_are_temperature_scaled_to_target_entropy(docs, drawn):
    token_counts = sum_tokens_by_source(docs.collect())
    weights = {row.source: row.weight for row in drawn}
    scaled_counts = {
        source: count ** drawn[0].exponent for source, count in token_counts.items()
    }
    assert weights == pytest.approx(
        {s: scaled / sum(scaled_counts.values()) for s, scaled in scaled_counts.items()}
    )
    assert -sum(
        weight * math.log2(weight) for weight in weights.values()
    ) == pytest.approx(1.5)
    for source, count in sum_tokens_by_source(drawn).items():
        assert abs(count - weights[source] * token_counts.total()) <= 21


def test_documents_repeat_only_after_source_is_exhausted(drawn):
    assert len({(row.doc_id, row.epoch) for row in drawn}) == len(drawn)
    sample_counts = Counter(row.doc_id for row in drawn if row.source == "")
    assert (
        len(sample_counts) == DOC_COUNTS_BY_SOURCE[""]
        and max(sample_counts.values()) - min(sample_counts.values()) <= 1
    )
    assert min(sample_counts.values()) > 1


def test_blocks_are_reshuffled_each_epoch_and_sources_interleave(drawn):
    sorted_rows = sorted(drawn, key=lambda row: row.position)
    first_order, second_order = (
        list(
            dict.fromkeys(
                r.block for r in sorted_rows if r.source is None and r.epoch == epoch
            )
        )
        for epoch in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(second_order)
    first_half_tokens = sum_tokens_by_source(
        row for row in sorted_rows if row.position < 0.5
    )
    for source, count in sum_tokens_by_source(drawn).items():
        assert first_half_tokens[source] / count == pytest.approx(0.5, abs=0.2)


def test_sampling_is_independent_of_partitioning(docs, drawn):
    assert_rows_equal(mix_sources(docs.repartition(7), MIXING_TARGET), drawn)


def test_budget_uses_custom_token_counts(docs):
    mixed_df = mix_sources(
        docs, Temperature(flatten=1, budget_tokens=50, max_epochs=9), F.lit(1)
    )
    assert {count for _, count in collect_rows(mixed_df.groupBy("source").count())} == {
        10
    }


def test_max_epochs_takes_precedence_over_target_entropy():
    token_counts = np.array([10.0, 10_000.0])
    source_counts = np.array([3.0, 1.0])
    exponent = choose_exponent(
        token_counts, source_counts, 10_000, Temperature(flatten=1, max_epochs=4)
    )
    assert 10**exponent / (
        token_counts**exponent @ source_counts
    ) * 10_000 / 10 == pytest.approx(4)
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(token_counts, source_counts, 50_000, Temperature())
