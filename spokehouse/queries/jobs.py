"""Queries that run end-to-end jobs or span multiple domains."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import serving
from spokehouse.analytics import overview
from spokehouse.operators import sales
from spokehouse.operators.integrity import build_duplicate_report, union_all
from spokehouse.operators.readings import daily_climate
from spokehouse.plans import sales_star, staging
from spokehouse.plans.lake_facts import load_staged_summaries
from spokehouse.plans.publishing import publish_warehouse
from spokehouse.plans.raw_zone import land_files
from spokehouse.plans.refresh import (
    analyse_landed_files,
    rebuild_warehouse,
    refresh_lake,
)
from spokehouse.plans.setup import create_warehouse, reset_warehouse
from spokehouse.plans.summaries import summarise_files
from spokehouse.queries import inputs
from spokehouse.schemas import ORDER_TABLES, STAGED_CSV, STAR_TABLES
from spokehouse.session import run_concurrently, scratch_path
from spokehouse.sources.parquet import ParquetSource
from spokehouse.warehouse import Warehouse


def _build_warehouse(
    spark: SparkSession, data_dir: str, run_date: datetime.date
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    source = ParquetSource(spark, data_dir)
    files_df = inputs.files(spark, data_dir)
    lexicon = inputs.lexicon(spark, data_dir)
    rebuild_warehouse(warehouse, source, files_df, lexicon, run_date)
    return warehouse


def full_warehouse_rebuild(
    spark: SparkSession, data_dir: str, run_date: datetime.date = inputs.RUN_DATE
) -> DataFrame:
    """Rebuild the warehouse and return each table's row count and control total."""
    return overview.compute_totals_after_rebuild(
        _build_warehouse(spark, data_dir, run_date)
    )


def warehouse_key_audit(
    spark: SparkSession, data_dir: str, run_date: datetime.date = inputs.RUN_DATE
) -> DataFrame:
    """Rebuild the warehouse and validate all primary, unique and foreign keys."""
    return overview.key_violations(_build_warehouse(spark, data_dir, run_date))


def lake_refresh(
    spark: SparkSession, data_dir: str, run_date: datetime.date = inputs.RUN_DATE
) -> DataFrame:
    """Refresh the raw zone, summaries and star schema, and return the data for three charts."""
    warehouse = Warehouse.scratch(spark)
    lexicon = inputs.lexicon(spark, data_dir)
    refresh_lake(warehouse, inputs.files(spark, data_dir), lexicon, run_date)
    return serving.chart_data(warehouse)


def lake_history_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a growing drop folder into one warehouse on three run dates and return the facts.

    To simulate restarts, the second run executes phase by phase and the final load is repeated.
    """
    root = Warehouse.scratch(spark).root
    lexicon = inputs.lexicon(spark, data_dir)
    files_df = inputs.files(spark, data_dir)
    first_date, second_date, last_date = (
        datetime.date(2023, month, 1) for month in (2, 3, 5)
    )

    def get_files_before(cutoff_date: datetime.date) -> DataFrame:
        return files_df.where(F.to_date("modified_at") < cutoff_date)

    refresh_lake(
        Warehouse(spark, root), get_files_before(first_date), lexicon, first_date
    )
    land_files(Warehouse(spark, root), get_files_before(second_date))
    analyse_landed_files(Warehouse(spark, root), lexicon, second_date)
    load_staged_summaries(Warehouse(spark, root))
    refresh_lake(Warehouse(spark, root), files_df, lexicon, last_date)
    load_staged_summaries(Warehouse(spark, root))
    return overview.list_lake_facts(Warehouse(spark, root))


def warehouse_publish(
    spark: SparkSession, data_dir: str, run_date: datetime.date = inputs.RUN_DATE
) -> DataFrame:
    """Rebuild the warehouse, publish it twice to one directory and return the published totals."""
    warehouse = _build_warehouse(spark, data_dir, run_date)
    output_dir = scratch_path(spark, "published")
    for _ in range(2):
        publish_warehouse(warehouse, output_dir)
    names = (*STAR_TABLES, *STAGED_CSV)
    return overview.compute_table_totals(
        {name: spark.read.parquet(f"{output_dir}/{name}") for name in names}
    )


def staged_summaries_load(
    spark: SparkSession, data_dir: str, run_date: datetime.date = inputs.RUN_DATE
) -> DataFrame:
    """Stage the three summaries as CSV, load them into the star schema and return the facts."""
    warehouse = Warehouse.scratch(spark)
    routed_df = inputs.routed_files(spark, data_dir)
    summarise_files(warehouse, routed_df, inputs.lexicon(spark, data_dir), run_date)
    load_staged_summaries(warehouse)
    return overview.list_lake_facts(warehouse)


def staging_snapshot(
    spark: SparkSession,
    data_dir: str,
    targets: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Snapshot source tables into staging and return metrics for each copy.

    By default, the address and order tables are copied to both staging layers. Tables missing from
    ``data_dir`` are reported as failed.
    """
    warehouse = Warehouse.scratch(spark)
    targets = targets or staging.both_layers(["raw_address", *ORDER_TABLES])
    copy_results = staging.snapshot_tables(
        warehouse, ParquetSource(spark, data_dir), targets
    )
    return staging.measure_copies(warehouse, copy_results).drop("reason")


def warehouse_setup_and_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's rows after setup, after a load and a second setup, and after a reset."""
    warehouse = Warehouse.scratch(spark)
    read = inputs.order_tables(spark, data_dir)
    counts_by_step = {}
    create_warehouse(warehouse)
    counts_by_step["rows_after_setup"] = overview.control_totals(warehouse)
    run_concurrently(
        spark,
        lambda: sales_star.load_dimensions(warehouse, read, "dim_product"),
        lambda: sales_star.replace_sales_facts(warehouse, read),
    )
    create_warehouse(warehouse)
    counts_by_step["rows_after_load"] = overview.control_totals(warehouse)
    reset_warehouse(warehouse)
    counts_by_step["rows_after_reset"] = overview.control_totals(warehouse)
    counts_df = union_all(
        df.withColumnRenamed("row_count", name) for name, df in counts_by_step.items()
    )
    return counts_df.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in counts_by_step)
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in order lines, product vendors, open assignments and sensor readings."""
    read = ParquetSource(spark, data_dir).read
    return build_duplicate_report(
        {
            "order_line": (
                read("raw_salesorderdetail"),
                ["salesorderid", "salesorderdetailid"],
            ),
            "product_vendor": (
                read("raw_productvendor"),
                ["productid", "businessentityid"],
            ),
            "open_assignment": (sales.active_assignments(read), ["businessentityid"]),
            "sensor_reading": (read("sensor_readings"), ["zone_id", "reading_time"]),
        }
    )


def daily_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine sales, warehouse climate and public sentiment metrics by day."""
    return overview.drill_across(
        sales.order_totals(inputs.order_tables(spark, data_dir)),
        daily_climate(inputs.readings(spark, data_dir)),
        inputs.analysed_posts(spark, data_dir),
    )
