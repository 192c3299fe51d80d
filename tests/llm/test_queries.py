"""Test the LLM queries and pipeline on sample tables, empty tables and conflicting column names."""

import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spokehouse.llm import queries, queries_sql
from spokehouse.llm.html_text import extract_main_text
from spokehouse.llm.personal_data import sanitise
from spokehouse.llm.quality_model import fit_quality_model
from spokehouse.llm.secrets import redact_secrets
from spokehouse.llm.tables import CORPUS_TABLES
from spokehouse.llm.warc import write_archives
from spokehouse.session import stored
from tests.helpers import assert_matches_sql, assert_rows_equal, read_source_rows
from tests.llm import corpus

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """row key own size rank count words lines kept epoch block position leaks contaminated
    component_id text_key source_key seed arc first rows term kind label sha1 payload
    a.b`c""".split()


def test_near_duplicate_components_match_sql(spark, small_dir):
    duck = duckdb.connect()
    duck.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    actual = queries.near_duplicate_components(spark, small_dir)
    assert_matches_sql(actual, duck, queries_sql.NEAR_DUPLICATE_COMPONENTS)


@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (queries.line_quality, corpus.base_measures),
        (
            queries.secret_ownership,
            lambda text: corpus.span_digest(text, corpus.SECRET_RULES),
        ),
        (
            queries.personal_data_spans,
            lambda text: corpus.span_digest(text, corpus.PII_RULES),
        ),
    ],
)
def test_document_metrics_match_reference(spark, medium_dir, query, measure):
    rows = read_source_rows(medium_dir, "documents")
    expected = [(row["doc_id"], *measure(row["text"])) for row in rows]
    actual = query(spark, medium_dir)
    assert_rows_equal(actual.select(actual.columns[: len(expected[0])]), expected)


def test_classifier_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_source_rows(medium_dir, "labels")
    }
    scored = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert (
        confusion[1, 1] > 20 * confusion[1, 0] and confusion[0, 0] > 4 * confusion[0, 1]
    )


def test_archives_sample_pages_and_extracts_article_text(spark, small_dir):
    pages = read_source_rows(small_dir, "pages")
    captures = queries.archived_captures(spark, small_dir).select(
        "page_id", "url", "payload_bytes"
    )
    assert_rows_equal(
        captures, [(p["page_id"], p["url"], len(p["html"].encode())) for p in pages]
    )
    texts = {
        row.page_id: row.text
        for row in queries.page_main_text(spark, small_dir).collect()
    }
    for page in pages:
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page["html"])[0]
        )
        assert len(texts[page["page_id"]].split()) == len(article.split())


def test_ring_shards_are_balanced_and_colocate_duplicate_texts(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_source_rows(medium_dir, "documents")
    }
    sharded = queries.ring_shards(spark, medium_dir)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(sharded.select("doc_id", "size", "text_crc32"), expected)
    assert_rows_equal(
        sharded.select("slot", "shard"),
        [divmod(index, 40) for index in range(len(texts))],
    )
    assert sharded.select("text_crc32", "shard").distinct().count() == len(
        set(texts.values())
    )


@pytest.fixture(scope="module")
def empty_corpus(small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in CORPUS_TABLES:
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.archived_captures,
        queries.quality_scores,
        queries.secret_ownership,
        queries.page_main_text,
        queries.personal_data_spans,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_pipeline_stages_produce_expected_rows_and_preserve_extra_columns(
    spark, tmp_path
):
    benchmark_text = corpus.generate_text("item", 30)
    duplicate_text = corpus.generate_text("copied")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    texts = [corpus.generate_text(doc_id) for doc_id in range(100)]
    texts += [
        f"Home | News | Shop\n{duplicate_text}",
        f"{duplicate_text} More.",
        f"{corpus.generate_text('leak')} {benchmark_text}",
    ]
    texts += corpus.EDGE_CASE_TEXTS
    rows = [
        (n, text, None, "web" if n >= 10 else None, None)
        for n, text in enumerate(texts)
    ]
    docs = spark.createDataFrame([*rows, rows[0]], CORPUS_TABLES["documents"])
    docs = docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )

    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        results.append(docs.collect())
        assert docs.columns[: len(columns)] == columns
        assert {row[name] for row in results[-1] for name in CONFLICTING_COLUMNS} == {
            "mine"
        }

    cleaned, deduplicated, decontaminated, mixed, sharded = (
        sorted(row.doc_id for row in r) for r in results
    )
    assert (cleaned, deduplicated) == ([0, *range(103)], [*range(101), 102])
    assert [(row.text, row.n_chars) for row in results[2] if row.doc_id >= 100] == [
        (duplicate_text, len(duplicate_text))
    ]
    assert (
        set(mixed) < set(decontaminated)
        and mixed.count(0) > 1
        and abs(len(mixed) - len(decontaminated)) <= 1
    )
    assert sharded == mixed and len(
        {(row.shard, row.slot) for row in results[-1]}
    ) == len(mixed)


def test_standalone_operators_preserve_conflicting_columns(spark, tmp_path):
    # The email address and password are synthetic test data.
    row = (
        1,
        1,
        None,
        None,
        "write to a@mail.example, password=Jd93nVq0sP",
        "<p>text</p>",
    )
    schema = "doc_id bigint, page_id bigint, source string, url string, text string, html string"
    docs = spark.createDataFrame([row, row], schema)
    docs = docs.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMNS, "spans", "score"]
        ),
    )
    model = fit_quality_model(docs, docs.selectExpr("doc_id", "1 AS label"))
    for operator in (sanitise, redact_secrets, extract_main_text, model.score):
        first, second = operator(docs).collect()
        assert first == second and sorted(first.asDict()) == sorted(docs.columns)
        assert {first[name] for name in CONFLICTING_COLUMNS} == {"mine"}
    assert sum(row.pages for row in write_archives(docs, str(tmp_path)).collect()) == 2


def test_core_library_does_not_import_llm_package():
    package = Path(queries.__file__).parent
    core_modules = set(package.parent.rglob("*.py")) - set(package.rglob("*.py"))
    assert [
        path for path in core_modules if re.search(r"\bllm\b", path.read_text())
    ] == []
