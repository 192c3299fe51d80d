"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class SideTableWriter:
    """Writes a job's narrow side tables with a fixed file count, at least one per core.

    A shuffle partition count tuned for full texts would otherwise produce many small files.
    """

    def __init__(self, spark: SparkSession, files: int) -> None:
        self.files = max(files, spark.sparkContext.defaultParallelism)

    def stored(self, rows: DataFrame, purpose: str) -> DataFrame:
        return stored(rows.repartition(self.files), purpose)

    def lookup(self, rows: DataFrame) -> DataFrame:
        return broadcast_if_small(rows.repartition(self.files))


def sanitize_text(name: str = "text") -> Column:
    """Return the column as non-null, valid UTF-8 text that is safe to pass to Python."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def split_words(text: Column) -> Column:
    """Split on ASCII whitespace. Equivalent to matching ``WORD_PATTERN``, but twice as fast."""
    for whitespace in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def wrap_rows(
    rows: DataFrame, output_cols: Sequence[str], **temp_cols: Column
) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with temporary columns.

    ``select("row.*", *output_cols)`` restores them alongside the operator's output columns.
    """
    passthrough_cols = (
        F.col("`" + name.replace("`", "``") + "`")
        for name in rows.drop(*output_cols).columns
    )
    return rows.select(
        F.struct(*passthrough_cols).alias("row"),
        *(c.alias(n) for n, c in temp_cols.items()),
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Embed a nested value in the query plan as a single literal, without using a Python worker."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
