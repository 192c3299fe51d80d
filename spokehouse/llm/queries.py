"""Entry points that run each corpus operator on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import (
    decontamination,
    html_text,
    jaccard,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    secrets,
    sharding,
    warc,
)
from spokehouse.llm.spans import count_spans, summarize_spans
from spokehouse.llm.tables import read_table
from spokehouse.session import scratch_path, stored

TRAINING_RING = sharding.Ring(shards=40)
MIN_GOOD_SCORE = 0.3
NUM_FOLDS = 5


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate cluster."""
    return jaccard.JaccardJoin(read_table(spark, sf_dir, "documents")).components()


def temperature_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a corpus-sized mixture by temperature sampling, with one row per document draw."""
    token_counts = mixing.token_counts(read_table(spark, sf_dir, "documents"))
    return mixing.sample_mixture(token_counts, mixing.plan_mixture(token_counts))


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule and ``kept`` flag."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    evaluated = quality_rules.apply_quality_rules(docs)
    return evaluated.withColumn("clean_chars", F.length("clean_text")).drop(
        "text", "clean_text"
    )


def archived_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's capture."""
    folder = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder, payloads=False))
    resolved_response = F.coalesce("original.response", "response")

    def get_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0)["fields"]["page-id"].cast("bigint")

    return warc.resolve_revisits(captures).select(
        get_page_id("metadata").alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        get_page_id("original.metadata").alias("refers_to"),
        "response.url",
        F.get("requests", 0)["http_line"].alias("request_line"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality model, holding out one of five folds, and score every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    labels = read_table(spark, sf_dir, "labels").withColumnRenamed("quality", "label")
    scored = quality_model.fit_quality_model(docs, labels.where(~held_out)).score(docs)
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def ring_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards whose row counts differ by at most one."""
    docs = read_table(spark, sf_dir, "documents")
    entries = docs.select(
        "doc_id",
        (F.zeroifnull(F.octet_length("text")).cast("bigint") + 16).alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.xxhash64("text").alias("text_key"),
    )
    sharded = sharding.assign_shards(
        stored(entries, "entries"), TRAINING_RING, key="text_key"
    )
    return sharded.drop("text_key").withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum containment."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs.select("doc_id", "text"), items).select(
        "doc_id",
        "contaminated",
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
    )


def secret_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts by kind and by verdict."""
    return secrets.find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *summarize_spans(secrets.BASE_KINDS),
        *(
            count_spans("verdict", verdict).alias(f"n_{verdict}")
            for verdict in secrets.VERDICTS
        ),
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = html_text.extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans: addresses, numbers and terms that could reveal them."""
    docs_with_spans = personal_data.find_personal_data(
        read_table(spark, sf_dir, "documents")
    )
    term_count = count_spans("kind", "term").alias("n_term")
    return docs_with_spans.select(
        "doc_id", *summarize_spans(personal_data.BASE_KINDS), term_count
    )
