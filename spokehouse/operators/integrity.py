"""Uniqueness and referential integrity checks, since file-based tables enforce neither."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.schemas import ForeignKey


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_keys(
    df: DataFrame, key_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``key_cols`` into ``key_column`` and ``key_value`` so one scan covers all keys."""
    key_exprs = [F.col(column).cast("bigint").alias(column) for column in key_cols]
    return df.select(*keep, *key_exprs).unpivot(
        [*keep], [*key_cols], "key_column", "key_value"
    )


def dimension_keys(
    read: Callable[[str], DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return ``key_column`` and ``key_value`` for every row of the referenced dimensions."""
    targets = dict.fromkeys((fk.dimension, fk.column) for fk in foreign_keys)
    return union_all(
        unpivot_keys(read(dimension), [column]) for dimension, column in targets
    )


def find_orphan_keys(
    read: Callable[[str], DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return foreign key values that have no matching dimension row. Null keys are allowed."""
    fact_keys_df = union_all(
        unpivot_keys(
            read(fact_table),
            [fk.column for fk in foreign_keys if fk.fact == fact_table],
        ).withColumn("fact_table", F.lit(fact_table))
        for fact_table in dict.fromkeys(fk.fact for fk in foreign_keys)
    )
    fact_row_count = F.count("*").alias("fact_rows")
    key_counts_df = (
        fact_keys_df.dropna()
        .groupBy("fact_table", "key_column", "key_value")
        .agg(fact_row_count)
    )
    orphans_df = key_counts_df.join(
        dimension_keys(read, foreign_keys), ["key_column", "key_value"], "left_anti"
    )
    return orphans_df.select(key_counts_df.columns)


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    key_counts_df = (
        df.dropna(subset=[*key_cols])
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts_df.where(F.col("row_count") > 1)


def build_duplicate_report(
    checks: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Run :func:`find_duplicate_keys` for each named check and union the results.

    Key values are cast to strings in columns ``key_1``, ``key_2`` and so on.
    """
    max_key_cols = max(len(key_cols) for _, key_cols in checks.values())

    def run_check(check_name: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        key_exprs = [F.col(column).cast("string") for column in key_cols] + [
            F.lit("")
        ] * (max_key_cols - len(key_cols))
        return find_duplicate_keys(df, key_cols).select(
            F.lit(check_name).alias("check_name"),
            *(expr.alias(f"key_{i}") for i, expr in enumerate(key_exprs, 1)),
            "row_count",
        )

    return union_all(
        run_check(check_name, *check) for check_name, check in checks.items()
    )
