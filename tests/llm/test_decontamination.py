"""Test the containment search against a brute-force comparison of benchmark items and documents."""

import random
import re

import pyarrow as pa
import pytest

from spokehouse.llm.decontamination import (
    Containment,
    ItemIndex,
    drop_contaminated,
    find_leaks,
)
from spokehouse.llm.tables import read_table
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    shingle_set,
)

ITEM_SCHEMA = "item_id bigint, text string"


def shingles(text, width=5):
    return shingle_set(re.findall(r"[^\W_]+", (text or "").casefold()), width)


@pytest.mark.parametrize("max_index_bytes", [10**8, 40_000])
def test_leaks_match_brute_force_containment(spark, max_index_bytes):
    rng = random.Random(5)
    items = [
        generate_text(f"item{size}", size)
        for size in (2, 5, 6, 9, *range(12, 90, 3), 400)
    ]
    texts = [*EDGE_CASE_TEXTS, items[0]]
    for seed in range(300):
        words = apply_random_edits(rng.choice(items), seed % 4, seed).split()
        leak = " ".join(words[: max(1, round(len(words) * rng.uniform(0.3, 1.3)))])
        padding = (
            generate_text(f"{side}{seed}", rng.choice([1, 30, 3000])) for side in "ab"
        )
        texts.append(f" {leak} ".join(padding))
    item_sets = list(map(shingles, items))
    expected = [
        (doc_id, len(item_set & doc_set) / len(item_set), item_id)
        for doc_id, doc_set in enumerate(
            shingles(text) | shingles(text, 2) for text in texts
        )
        for item_id, item_set in enumerate(item_sets)
        if 2 * len(item_set & doc_set) >= len(item_set)
    ]
    assert 100 < len(expected) < 280
    edge_case_items = [(3, items[3]), (77, None), (78, "")]
    benchmark_df = spark.createDataFrame(
        [*enumerate(items), *edge_case_items], ITEM_SCHEMA
    )
    leaks_df = find_leaks(
        documents(spark, texts), benchmark_df, max_index_bytes=max_index_bytes
    )
    assert_rows_equal(leaks_df.selectExpr("doc_id", "inline(leaks)"), expected)


def test_matching_ignores_case_punctuation_and_gaps(spark):
    item = "Wie groß ist die Fläche, wenn “jede” Seite drei Meter mißt?"
    split_item_words = generate_text("far", 60).split()
    texts = [
        f"{generate_text(1)} {item.upper()}",
        "wie groß ist die\nfläche wenn 'jede' seite — drei meter mißt",
        " ".join(
            [*split_item_words[:25], generate_text(2, 20_000), *split_item_words[25:50]]
        ),
        generate_text(3),
        None,
    ]
    benchmark_df = spark.createDataFrame(
        [(None, item), (1, " ".join(split_item_words))], ITEM_SCHEMA
    )
    assert_rows_equal(
        drop_contaminated(documents(spark, texts), benchmark_df),
        [(3, generate_text(3)), (4, None)],
    )
    assert drop_contaminated(
        documents(spark, texts), benchmark_df.limit(0)
    ).count() == len(texts)


def test_short_items_match_as_exact_phrases():
    rng = random.Random(7)
    items, texts = (
        [" ".join(rng.choices("abcdef", k=rng.randrange(limit))) for _ in range(200)]
        for limit in (5, 30)
    )
    index = ItemIndex(
        pa.table({"item_id": range(len(items)), "text": items}), Containment()
    )
    for text, leaks in zip(
        texts, index.leaks(pa.array(texts)).to_pylist(), strict=True
    ):
        expected_ids = [
            item_id
            for item_id, item in enumerate(items)
            if item and f" {item} " in f" {text} "
        ]
        assert leaks == [
            {"containment": 1.0, "item_id": item_id} for item_id in expected_ids
        ]


def test_detects_embedded_items_in_scripts_without_spaces(spark):
    items = [
        "法国的首都是哪里？",
        "コーヒーはどこですか",
        "เมืองหลวงคืออะไร",
        "春天、夏天、秋天、冬天、雨季",
    ]
    contaminated_texts = [
        "他问法国的首都是哪里呢",
        f"ねえ{items[1]}と",
        f"ถามว่า{items[2]}ครับ",
        f"有{items[3]}等",
    ]
    clean_texts = ["德国的首都是哪里？", "法国的首都", "是哪里", None]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    clean_df = drop_contaminated(
        documents(spark, clean_texts + contaminated_texts), benchmark_df
    )
    assert_rows_equal(clean_df, list(enumerate(clean_texts)))


def test_plan_evaluates_udf_once_without_shuffle(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = get_executed_plan(
        drop_contaminated(docs_df, read_table(spark, small_dir, "benchmark"))
    )
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("threshold", [0.35, 0.5, 1.0])
def test_shared_instruction_causes_no_false_candidates_or_missed_leaks(threshold):
    instruction = generate_text("instruction", 20)
    items = [f"{instruction} {generate_text(f'question{i}', 34)}" for i in range(300)]
    items.append(generate_text("another kind", 30))
    config = Containment(threshold)
    index = ItemIndex(pa.table({"item_id": range(len(items)), "text": items}), config)

    instruction_texts = pa.array(
        f"{generate_text(seed)} {instruction}" for seed in range(50)
    )
    assert len(index.candidates(config.shingles(instruction_texts))[0]) == 0

    texts = [
        f"{generate_text(size)} {' '.join(items[size].split()[:size])}"
        for size in range(56)
    ]
    texts += [" ".join(items[size].split()[size:]) for size in range(56)] + [items[-1]]
    item_sets = list(map(shingles, items))
    expected = [
        [
            item_id
            for item_id, item_set in enumerate(item_sets)
            if len(item_set & doc_set) / len(item_set) >= threshold
        ]
        for doc_set in map(shingles, texts)
    ]
    leaks_by_doc = index.leaks(pa.array(texts)).to_pylist()
    assert [[leak["item_id"] for leak in leaks] for leaks in leaks_by_doc] == expected
    assert sum(map(len, expected)) > 2
