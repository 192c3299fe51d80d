"""Schemas and reader for the corpus tables, stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.parquet import ParquetSource

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's declared columns, repartitioning a single small file across all cores."""
    return ParquetSource(spark, folder, CORPUS_TABLES).read_spread(name)
