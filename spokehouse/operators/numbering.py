"""Row numbers and ranks for groups that are too large for one task.

A window function processes each group in a single task. These functions instead range-partition the
rows evenly, regardless of group boundaries. Rows are numbered within each partition, then offset by
their group's row count in preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.session import materialize


def number_rows(
    df: DataFrame, output_col: str, order: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1 without gaps; tied rows get consecutive numbers."""
    partition_window = Window.partitionBy("_slice", *group).orderBy(*order, "_row")
    return (
        _with_partition_offsets(df, [*group, *order], _group_before=group)
        .withColumn(
            output_col, F.col("_group_before") + F.row_number().over(partition_window)
        )
        .select(*df.columns, output_col)
    )


def rank_rows(
    df: DataFrame, output_col: str, measure_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's rows by ``measure_col`` in descending order; ties share a rank."""
    partition_window = Window.partitionBy("_slice", *group).orderBy(F.desc(measure_col))
    rank = (
        F.col("_group_before") - F.col("_tie_before") + F.rank().over(partition_window)
    )
    return (
        _with_partition_offsets(
            df,
            [*group, F.desc(measure_col)],
            _group_before=group,
            _tie_before=[*group, measure_col],
        )
        .withColumn(output_col, rank)
        .select(*df.columns, output_col)
    )


def _with_partition_offsets(
    df: DataFrame, order: Sequence[str | Column], **offset_keys: Sequence[str]
) -> DataFrame:
    """Add the partition ID (``_slice``) and one offset column per entry in ``offset_keys``.

    Each offset is the number of rows with the same key values in preceding partitions.
    """
    # A materialized row ID lets large ties span partitions and keeps their order across retries.
    df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    if df.rdd.getNumPartitions() <= 1:
        return df.withColumns(
            dict.fromkeys(["_slice", *offset_keys], F.lit(0).cast("bigint"))
        )

    # Spark picks range boundaries by sampling, so materialize the partitions before counting.
    repartitioned_df = df.repartitionByRange(*order, "_row")
    materialized_df = materialize(
        repartitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    result_df = materialized_df
    for offset_col, key_cols in offset_keys.items():
        join_key = F.struct("_slice", *key_cols).alias("_place")
        cumulative_window = Window.partitionBy(*key_cols).orderBy("_slice")
        # Only a partition's first key can appear in earlier ones: at most one offset per partition.
        offsets_df = (
            materialized_df.groupBy("_slice", *key_cols)
            .agg(F.count("*").alias("_rows"))
            .select(
                join_key,
                (F.sum("_rows").over(cumulative_window) - F.col("_rows")).alias(
                    offset_col
                ),
            )
            .where(F.col(offset_col) > 0)
        )
        result_df = result_df.select("*", join_key).join(
            F.broadcast(offsets_df), "_place", "left"
        )
        result_df = result_df.fillna({offset_col: 0}).drop("_place")
    return result_df
