"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.jaccard import JaccardJoin, drop_near_duplicates
from spokehouse.llm.partenum import PartEnum, find_candidate_docs
from tests.helpers import LARGE_DATA_CONF, assert_rows_equal, session_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    components,
    documents,
    apply_random_edits,
    generate_text,
    find_similar_pairs,
)


def near_duplicate_groups():
    """Build near duplicates around the threshold and size band boundaries, a transitive chain and boilerplate."""
    texts = list(EDGE_CASE_TEXTS)
    for length in (5, 6, 7, 8, 11, 19, 20, 36, 67, 68, 130, 262, 515):
        original = generate_text(length, length)
        texts += [
            original,
            original.upper(),
            " ".join(original.split()[: length * 4 // 5]),
        ]
        texts += [
            apply_random_edits(original, 1 + seed * length // 120, seed)
            for seed in range(9)
        ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 300, 14)]
    texts += [
        f"{generate_text('passage')} {generate_text(suffix_len, suffix_len)}"
        for suffix_len in range(1, 60)
    ]
    # Sharing 75 of 100 shingles meets the threshold; 74 of 99 does not.
    for seed, sizes in (("at", (79, 104)), ("below", (78, 103))):
        texts += [" ".join(generate_text(seed, 200).split()[:size]) for size in sizes]
    random.Random(1).shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def joined(spark):
    texts = near_duplicate_groups()
    sets, pairs = find_similar_pairs(texts)
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    return (
        JaccardJoin(documents(spark, texts), block_shingles=300),
        sets,
        pairs,
        canonical_ids,
    )


def test_components_match_brute_force(spark, joined):
    join, sets, pairs, canonical_ids = joined
    expected = zip(
        range(len(sets)), map(len, sets), components(len(sets), pairs), canonical_ids
    )
    with session_settings(spark, LARGE_DATA_CONF):
        assert_rows_equal(join.components(), expected)


def test_pairs_and_link_counts_match_brute_force(joined):
    join, sets, pairs, canonical_ids = joined
    expected_pairs = [
        (a, b, similarity)
        for (a, b), similarity in pairs.items()
        if {a, b} <= set(canonical_ids)
    ]
    assert any(similarity == 0.75 for *_, similarity in expected_pairs)
    assert_rows_equal(join.pairs(), expected_pairs)
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    assert_rows_equal(
        join.link_counts(),
        [(doc_id, link_counts[doc_id]) for doc_id in range(len(sets))],
    )


SCHEMES = [
    PartEnum(75, 1),
    PartEnum(40, 1),
    PartEnum(90, 1, 4, 2),
    PartEnum(75, 1, 1, 0),
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sampled_from(SCHEMES),
    st.integers(1, 3000),
    st.floats(0, 1),
    st.integers(0, 10**6),
)
def test_sets_at_threshold_share_required_signatures(
    scheme, overlap, left_fraction, seed
):
    num_differing = overlap * 100 // scheme.percent - overlap
    words = [f"{seed}w{i}" for i in range(overlap + num_differing)]
    num_left_only = int(num_differing * left_fraction)
    sets = scheme.sets(
        pa.array(
            [
                " ".join(words[: num_left_only + overlap]),
                " ".join(words[num_left_only:]),
            ]
        )
    )
    band = int(max(sets.sizes())).bit_length()
    band_signatures = [
        (set(entry.signatures.run(i).tolist()), entry.needed[i])
        for entry in scheme.sign(sets)
        for i in range(len(entry.rows))
        if entry.bands[i] == band
    ]
    (left_signatures, left_required), (right_signatures, right_required) = (
        band_signatures
    )
    assert len(left_signatures & right_signatures) >= max(left_required, right_required)
    assert min(left_required, right_required) > 0


def test_shared_boilerplate_produces_no_candidates(spark):
    texts = [
        f"{generate_text('footer', 25)} {generate_text(seed)}" for seed in range(3000)
    ]
    assert find_candidate_docs(documents(spark, texts), PartEnum(), 0).isEmpty()


def test_large_near_duplicate_cluster_needs_no_tiled_comparison(spark):
    original = generate_text("popular", 300)
    join = JaccardJoin(
        documents(
            spark,
            [apply_random_edits(original, seed % 5, seed) for seed in range(1500)],
        )
    )
    components_df = join.components().select("doc_id", "component_id")
    assert_rows_equal(components_df.select("component_id").distinct(), [(0,)])
    assert join._open_sets(components_df).isEmpty()


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (9, other_text),
        (9, "short"),
        (-3, generate_text(3)),
    ]
    rows += [(None, text), (None, text), (1, None), (2, None), (3, "")]
    deduplicated_df = drop_near_duplicates(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert_rows_equal(deduplicated_df, [rows[0], rows[3], *rows[5:]])
