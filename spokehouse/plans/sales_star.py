"""Load the sales star schema from the order database."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.integrity import dimension_keys, unpivot_keys
from spokehouse.operators.joins import choose_shuffle_hint
from spokehouse.operators.sales import (
    SALES_DIMENSIONS,
    ReadTable,
    build_facts_from_lines,
    placed_lines,
)
from spokehouse.plans.loading import (
    append_facts,
    extend_calendar,
    insert_if_absent,
    replace_facts,
)
from spokehouse.plans.phases import Phases, run_phases
from spokehouse.plans.staging import stage_order_tables, staged_order_tables
from spokehouse.schemas import SALES_FOREIGN_KEYS, SALES_KEY_USAGE, STAR_TABLES
from spokehouse.session import run_concurrently, stored, unsorted_writes
from spokehouse.sources.order_system import Source
from spokehouse.warehouse import Warehouse

FACTS_PER_TASK = 1_500_000


def load_dimensions(warehouse: Warehouse, read: ReadTable, *names: str) -> None:
    """Insert missing members into the named sales dimensions (all six by default)."""

    def load_dimension(name: str) -> None:
        if name == "dim_date":
            extend_calendar(warehouse, read("raw_salesorderheader"), "orderdate")
        else:
            members_df = SALES_DIMENSIONS[name](read)
            insert_if_absent(warehouse.table(name), members_df, STAR_TABLES[name].key)

    names = names or (*SALES_DIMENSIONS, "dim_date")
    run_concurrently(
        warehouse.spark, *(partial(load_dimension, name) for name in names)
    )


def load_sales_facts(
    warehouse: Warehouse, read: ReadTable, one_vendor: bool = False
) -> None:
    """Overwrite ``fact_sales`` and write order lines without a dated header to the rejects table.

    Lines are read and joined to their orders once. The result is materialized with dated and
    rejected lines in separate partitions, so each read can prune the other partition.
    """
    lines_df = _join_lines_to_orders(read).withColumn(
        "dated", F.col("order_year").isNotNull()
    )
    with unsorted_writes(warehouse.spark):
        stored_df = stored(lines_df, "placed-lines", partition_by="dated")
    valid_df = stored_df.where("dated")
    rejects_df = stored_df.where("not dated").select("rejected.*")
    run_concurrently(
        warehouse.spark,
        lambda: replace_facts(
            warehouse,
            "fact_sales",
            _build_partitioned_facts(valid_df, read, one_vendor),
        ),
        lambda: warehouse.rejects("order_lines").replace(rejects_df),
    )


def replace_sales_facts(
    warehouse: Warehouse, read: ReadTable, one_vendor: bool = False
) -> None:
    """Overwrite ``fact_sales`` without recording rejects."""
    replace_facts(
        warehouse,
        "fact_sales",
        _build_partitioned_facts(_join_lines_to_orders(read), read, one_vendor),
    )


def _join_lines_to_orders(read: ReadTable, some_orders: bool = False) -> DataFrame:
    """Join order lines to headers, avoiding a single-task sort of a skewed order if possible."""
    return placed_lines(
        read, some_orders, choose_shuffle_hint(read("raw_salesorderheader"))
    )


def _build_partitioned_facts(
    lines_df: DataFrame, read: ReadTable, one_vendor: bool
) -> DataFrame:
    """Build sales facts in single-year partitions of up to roughly ``FACTS_PER_TASK`` rows.

    Each task sorts everything it writes. Spark would size partitions by the compressed size of the
    order lines, ignoring the vendor join fan-out, so the facts are counted first using only their
    keys. Repartitioning comes after the last join, since a shuffle there would discard it. Rows are
    hashed by ``line_no`` because hashing the line's key would send all its duplicates to one task.
    """
    facts_df = build_facts_from_lines(lines_df, read, one_vendor)
    year_counts = facts_df.groupBy("order_year").count().collect()
    range_entries, num_partitions = [], 0
    for year, count in sorted(year_counts, reverse=True):
        num_buckets = math.ceil(count / FACTS_PER_TASK)
        range_entries += [F.lit(year), F.lit([num_partitions, num_buckets])]
        num_partitions += num_buckets
    if num_partitions:
        partition_range = F.create_map(*range_entries)[F.col("order_year")]
        partition_id = partition_range[0] + F.pmod(
            F.xxhash64("line_no"), partition_range[1]
        )
        facts_df = facts_df.repartitionById(num_partitions, partition_id.cast("int"))
    # Fact IDs follow the sales order sequence. Sorting by year first avoids another sort on write.
    return facts_df.sortWithinPartitions("order_year", "salesorderid")


def append_sales_facts(
    warehouse: Warehouse, read: ReadTable, batch_id: str, one_vendor: bool = False
) -> None:
    """Append the facts for a batch of new orders, skipping the batch if it is already loaded."""
    if batch_id not in warehouse.table("fact_sales").batches():
        facts_df = _build_partitioned_facts(
            _join_lines_to_orders(read, some_orders=True), read, one_vendor
        )
        append_facts(warehouse, "fact_sales", facts_df, batch_id)


def check_sales_keys(warehouse: Warehouse) -> None:
    """Count stored facts per month and foreign key value in one scan, and record orphaned keys.

    The counts are staged as ``SALES_KEY_USAGE``, which is also used to reconcile the load.
    """
    key_cols = ["key_column", "key_value"]
    month_cols = ["year", "month"]
    facts_df = warehouse.read("fact_sales").withColumns(
        {"year": F.col("order_year"), "month": F.expr("int(datekey div 100 % 100)")}
    )
    fk_cols = [fk.column for fk in SALES_FOREIGN_KEYS]
    total_sales = F.sum(
        F.when(F.col("key_column") == "datekey", F.col("totalpenjualan"))
    )
    dim_keys_df = dimension_keys(warehouse.read, SALES_FOREIGN_KEYS).withColumn(
        "known", F.lit(True)
    )
    usage_table = warehouse.staging(SALES_KEY_USAGE)
    counts_df = (
        unpivot_keys(facts_df, fk_cols, keep=[*month_cols, "totalpenjualan"])
        .dropna(subset="key_value")
        .groupBy(*key_cols, *month_cols)
        .agg(F.count("*").alias("fact_rows"), total_sales.alias("total_sales"))
        .join(dim_keys_df, key_cols, "left")
    )
    with unsorted_writes(warehouse.spark):
        usage_table.replace(counts_df)
    unmatched_df = usage_table.read().where(F.col("known").isNull())
    orphans_df = unmatched_df.groupBy(
        F.lit("fact_sales").alias("fact_table"), *key_cols
    ).agg(F.sum("fact_rows").alias("fact_rows"), F.lit("unknown_key").alias("reason"))
    warehouse.rejects("sales_keys").replace(orphans_df)


def sales_phases(
    warehouse: Warehouse, source: Source, one_vendor: bool = False
) -> Phases:
    """Return the phases run by :func:`refresh_sales_star`."""
    read_staged = staged_order_tables(warehouse, source)
    return {
        "stage the order database": lambda: stage_order_tables(warehouse, source),
        "load the sales dimensions": lambda: load_dimensions(warehouse, read_staged),
        "load the sales facts": lambda: load_sales_facts(
            warehouse, read_staged, one_vendor
        ),
        "check the sales keys": lambda: check_sales_keys(warehouse),
    }


def refresh_sales_star(
    warehouse: Warehouse, source: Source, one_vendor: bool = False
) -> None:
    """Stage the order database, then load the six dimensions and the fact from the copies.

    Facts with keys that no dimension knows stay, and are listed in the rejects ``sales_keys``.
    """
    run_phases(warehouse.spark, sales_phases(warehouse, source, one_vendor))
