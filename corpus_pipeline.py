"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard.

Every stage operates on full documents, preserves extra columns regardless of their names, and
returns an empty DataFrame for empty input. Only the final stage adds columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.decontamination import drop_contaminated
from spokehouse.llm.frames import wrap_rows
from spokehouse.llm.jaccard import drop_near_duplicates
from spokehouse.llm.mixing import mix_sources
from spokehouse.llm.quality_rules import clean_documents
from spokehouse.llm.sharding import Ring, assign_shards
from spokehouse.llm.tables import read_table
from spokehouse.session import stored

NUM_SHARDS = 40


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents without text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, treating null as a single source."""
    wrapped = wrap_rows(
        docs, [], **{name: F.col(name) for name in ("doc_id", "source", "text")}
    )
    return mix_sources(wrapped).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique ``slot`` in an evenly sized ``shard``."""
    return assign_shards(docs, Ring(NUM_SHARDS))


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
