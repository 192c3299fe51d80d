"""Table load strategies: insert-only dimensions, facts with surrogate keys, and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.operators.calendar import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    build_calendar,
)
from spokehouse.operators.numbering import number_rows
from spokehouse.schemas import SENTIMENT_CATEGORIES, STAR_TABLES
from spokehouse.session import materialize
from spokehouse.sources.tables import Table
from spokehouse.warehouse import Warehouse


def insert_if_absent(
    table: Table,
    rows: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
    batch: str | None = None,
) -> None:
    """Insert one row for each ``key`` not yet in the table. Existing rows are never updated.

    Rows are deduplicated by keeping the first per key, sorted ascending by the ``order_by``
    columns and then by all other columns, with nulls last.
    """
    sort_order = (
        F.asc_nulls_last(column) for column in dict.fromkeys([*order_by, *rows.columns])
    )
    # Spark keeps only the first row per key before the shuffle, so hot keys don't cause skew.
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*sort_order))
    deduplicated_df = (
        rows.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )
    table.append(_filter_new_keys(deduplicated_df, table, key), batch)


def _filter_new_keys(rows: DataFrame, table: Table, key: str) -> DataFrame:
    if not table.exists():
        return rows
    existing_keys = table.read().select(F.col(key).alias("_stored"))
    return rows.join(
        existing_keys, F.col(key).eqNullSafe(F.col("_stored")), "left_anti"
    )


def add_dimension_members(
    warehouse: Warehouse, dimension: str, rows: DataFrame, batch: str | None = None
) -> None:
    """Insert new zones, categories or companies, assigning the next surrogate keys in name order."""
    table = warehouse.table(dimension)
    surrogate_key = STAR_TABLES[dimension].key
    natural_key = STAR_TABLES[dimension].member
    max_id = (
        table.read().agg(F.max(surrogate_key)).first()[0] if table.exists() else None
    )
    new_keys = _filter_new_keys(
        rows.select(natural_key).dropna().distinct(), table, natural_key
    )
    members = number_rows(new_keys, surrogate_key, order=[natural_key]).withColumns(
        {
            surrogate_key: F.col(surrogate_key) + (max_id or 0),
            "modified_date": F.localtimestamp(),
        }
    )
    # Only the company dimension stores the load timestamp. Its industry is always null.
    null_columns = {
        name: F.lit(None) for name in table.schema.names if name not in members.columns
    }
    table.append(members.withColumns(null_columns), batch)


def seed_categories(warehouse: Warehouse) -> None:
    """Insert the three sentiment categories unless they are already seeded."""
    warehouse.table("dim_sentiment_category").append(
        _build_categories(warehouse.spark), batch="seed"
    )


def _build_categories(spark: SparkSession) -> DataFrame:
    ids = spark.range(1, len(SENTIMENT_CATEGORIES) + 1, numPartitions=1).toDF(
        "sentiment_id"
    )
    name = F.elt("sentiment_id", *map(F.lit, SENTIMENT_CATEGORIES))
    return ids.withColumn("category_name", name)


def extend_calendar(warehouse: Warehouse, rows: DataFrame, date_col: str) -> None:
    """Extend ``dim_date``, without gaps, to cover its default range and all dates in ``rows``."""
    start, end = rows.agg(
        F.to_date(F.min(date_col)), F.to_date(F.max(date_col))
    ).first()
    start = min(start or CALENDAR_START_DATE, CALENDAR_START_DATE)
    end = max(end or CALENDAR_END_DATE, CALENDAR_END_DATE)
    calendar_df = build_calendar(warehouse.spark, start, end)
    with warehouse.calendar_lock:
        table = warehouse.table("dim_date")
        table.append(
            _filter_new_keys(calendar_df, table, "datekey"), batch=f"{start}_{end}"
        )


def replace_facts(warehouse: Warehouse, fact_name: str, rows: DataFrame) -> None:
    """Overwrite the fact table with ``rows``, assigning each a unique ID."""
    warehouse.table(fact_name).replace(_with_ids(rows, fact_name, above=0))


def append_facts(
    warehouse: Warehouse, fact_name: str, rows: DataFrame, batch: str
) -> None:
    """Append ``rows`` with IDs above the current maximum, unless ``batch`` is already loaded."""
    table = warehouse.table(fact_name)
    # IDs increase with each load, so the latest non-empty load contains the maximum.
    newest_first = (table.read_load(load) for load in reversed(table.loads()))
    max_ids = (
        facts.agg(F.max(STAR_TABLES[fact_name].key)).first()[0]
        for facts in newest_first
    )
    table.append(
        _with_ids(rows, fact_name, above=next(filter(None, max_ids), 0)), batch
    )


def replace_days(warehouse: Warehouse, fact_name: str, rows: DataFrame) -> None:
    """Overwrite the facts for the dates in ``rows``, preserving other dates' rows and IDs."""
    table = warehouse.table(fact_name)
    existing_df = table.read()
    if (
        max_id := table.exists()
        and existing_df.agg(F.max(STAR_TABLES[fact_name].key)).first()[0]
    ):
        unchanged_df = existing_df.join(rows, "datekey", "left_anti")
        table.replace(
            unchanged_df.unionByName(
                _with_ids(rows, fact_name, max_id).select(unchanged_df.columns)
            )
        )
    else:
        replace_facts(warehouse, fact_name, rows)


def _with_ids(rows: DataFrame, fact_name: str, above: int) -> DataFrame:
    """Add surrogate keys. Each partition has its own ID range, so they stay unique on task retry."""
    return rows.withColumn(
        STAR_TABLES[fact_name].key, F.monotonically_increasing_id() + (above + 1)
    )


def upsert(
    table: Table,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: str,
) -> None:
    """Merge ``updates`` into the table, unless ``batch`` is already loaded.

    ``merge_fn`` reduces the union of existing and new rows to one row per key. Only the affected
    partitions are read and rewritten.
    """
    if batch in table.batches():
        return
    affected_partitions = None
    if table.partition_by and table.exists():
        updates = materialize(updates)
        affected_partitions = [
            row[0] for row in updates.select(table.partition_by[0]).distinct().collect()
        ]
    existing_df = table.read(affected_partitions)
    merged = merge_fn(existing_df.select(updates.columns).unionByName(updates))
    # Rebalance so that each task doesn't write a small file to every partition.
    table.patch(
        (
            merged.hint("rebalance", *table.partition_by)
            if affected_partitions
            else merged
        ),
        batch,
    )
