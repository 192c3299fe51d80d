"""Tests for line filters and text quality metrics. The low-quality samples are synthetic."""

import random

from spokehouse.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    clean_documents,
)
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, base_measures, documents, generate_text

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "é😀\t",
        "\n",
        "\r\n",
        "# ",
        "a b c d e f g h ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        generate_text(1, 19),
        generate_text(1, 20),
    ]
    # Repetition threshold: 30 of 100 repeated words is at the limit; 30 of 99 exceeds it.
    texts += [
        f"{generate_text(1, 15)} {generate_text(2, gap_len)} {generate_text(1, 15)}"
        for gap_len in (70, 69)
    ]
    metrics_df = apply_quality_rules(documents(spark, texts))
    expected = [(doc_id, *base_measures(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(metrics_df.select("doc_id", *BASE_COLUMNS), expected)
    assert metrics_df.where("base_failed and kept").isEmpty()


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    prose = [
        generate_text(1),
        "Really?! It costs $5 & tax: 20%.",
        "“So it ends.”",
        "它到此结束。",
        generate_text(2),
    ]
    navigation = [
        "Home | News | Sport | Weather",
        "Start > Shop > Bikes.",
        "  Read more…",
    ]
    boilerplate = [
        "© 2020 Acme. All Rights Reserved.",
        "so buy buy buy buy now. now. now. now.",
    ]
    punctuation = [
        "a line that just stops",
        "win$$$ big### now*** here%%%.",
        "WOW!! " * 4 + "END.",
    ]
    text = "\n".join([*navigation, *prose, "", prose[1], *boilerplate, *punctuation])
    row = apply_quality_rules(documents(spark, [text])).first()
    assert row.clean_text == "\n".join(prose)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (3, 2, 3)
    assert row.kept and row.n_dup_lines == 1


def test_drops_documents_exceeding_max_lost_share(spark):
    menu = " | ".join(generate_text(2, 60).split())
    docs_df = documents(
        spark,
        [
            f"{menu}\n{generate_text(1, 30)}",
            f"{menu}\n{generate_text(1, 200)}",
            *EDGE_CASE_TEXTS,
        ],
    )
    assert_rows_equal(clean_documents(docs_df), [(1, generate_text(1, 200))])
    lenient_df = clean_documents(docs_df, QualityRules(max_lost_share=0.9))
    assert_rows_equal(
        lenient_df, [(0, generate_text(1, 30)), (1, generate_text(1, 200))]
    )


def test_plan_scans_once_without_shuffle_or_python_udfs(spark, small_dir):
    plan = get_executed_plan(
        clean_documents(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert plan.count("Generate") == plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Python" not in plan
