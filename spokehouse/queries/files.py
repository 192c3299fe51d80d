"""Queries that ingest, parse and summarise dropped files."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.analytics.overview import reject_counts
from spokehouse.operators.routing import build_inventory, route_files, volume_by_domain
from spokehouse.plans import summaries
from spokehouse.plans.raw_zone import DropSource, land_files, list_dropped_files
from spokehouse.queries import inputs
from spokehouse.schemas import POST_SUMMARY, SENSOR_SUMMARY
from spokehouse.warehouse import Warehouse


def file_inventory(
    spark: SparkSession, data_dir: str, drop: DropSource | None = None
) -> DataFrame:
    """List every file with its type, domain and layout, using ``drop`` as the source if given."""
    return build_inventory(
        route_files(list_dropped_files(spark, drop or inputs.files(spark, data_dir)))
    )


def files_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file counts and total bytes per domain and file type."""
    return volume_by_domain(file_inventory(spark, data_dir))


def raw_zone_ingest(
    spark: SparkSession, data_dir: str, drop: DropSource | None = None
) -> DataFrame:
    """Ingest the files, from ``drop`` if given, and return the manifest rows for landed files."""
    warehouse = Warehouse.scratch(spark)
    land_files(warehouse, drop or inputs.files(spark, data_dir))
    return (
        warehouse.manifest()
        .read()
        .where(F.col("status") == "landed")
        .drop("domain", "status")
    )


def sensor_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sensor files into one DataFrame, aligning columns by name."""
    routed_df = inputs.routed_files(spark, data_dir)
    return summaries.stage_sensor_lines(Warehouse.scratch(spark), routed_df)


def post_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-blank posts from all text and CSV files into one DataFrame."""
    routed_df = inputs.routed_files(spark, data_dir)
    return summaries.stage_post_texts(Warehouse.scratch(spark), routed_df)


def sensor_files_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the daily means per zone from the sensor files."""
    warehouse = Warehouse.scratch(spark)
    summaries.summarise_sensor_files(warehouse, inputs.routed_files(spark, data_dir))
    return warehouse.staging(SENSOR_SUMMARY).read()


def post_files_analysis(
    spark: SparkSession, data_dir: str, run_date: datetime.date = inputs.RUN_DATE
) -> DataFrame:
    """Stage and return the posts from the social media files, with sentiment and top words."""
    warehouse = Warehouse.scratch(spark)
    routed_df = inputs.routed_files(spark, data_dir)
    summaries.summarise_post_files(
        warehouse, routed_df, inputs.lexicon(spark, data_dir), run_date
    )
    return warehouse.staging(POST_SUMMARY).read()


def lake_analysis(
    spark: SparkSession, data_dir: str, run_date: datetime.date = inputs.RUN_DATE
) -> DataFrame:
    """Stage all three summaries and return an audit row for each file."""
    warehouse = Warehouse.scratch(spark)
    routed_df = inputs.routed_files(spark, data_dir)
    summaries.summarise_files(
        warehouse, routed_df, inputs.lexicon(spark, data_dir), run_date
    )
    return summaries.audit_files(warehouse, routed_df)


def lake_reject_reasons(
    spark: SparkSession, data_dir: str, run_date: datetime.date = inputs.RUN_DATE
) -> DataFrame:
    """Stage all three summaries and count rejected files, readings and records by reason."""
    warehouse = Warehouse.scratch(spark)
    routed_df = inputs.routed_files(spark, data_dir)
    summaries.summarise_files(
        warehouse, routed_df, inputs.lexicon(spark, data_dir), run_date
    )
    return reject_counts(warehouse)
