"""Ingest sensor readings incrementally, one delivery at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.dates import month_key
from spokehouse.functions.means import TOTAL_TYPE, merge_totals
from spokehouse.operators.readings import (
    REJECT_REASONS,
    daily_totals,
    rejected_readings,
    valid_readings,
    with_daily_means,
)
from spokehouse.plans.loading import upsert
from spokehouse.session import run_concurrently
from spokehouse.sources.tables import Table
from spokehouse.warehouse import Warehouse

# The consumer-facing columns of `zone_days`; the rest hold state for the next merge.
DAILY_MEAN_COLUMNS = (
    "measurement_date",
    "zone_name",
    "reading_count",
    "avg_temperature_c",
    "avg_humidity_percent",
)

_ZONE_DAYS_SCHEMA = f"""
    measurement_date date, zone_name string, reading_count bigint, avg_temperature_c double,
    avg_humidity_percent double, temperature_total {TOTAL_TYPE}, humidity_total {TOTAL_TYPE},
    first_delivery int, last_delivery int, month int"""


def quarantine_readings(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Stage valid readings, quarantine invalid ones, and return row counts per source file."""
    staging_table = warehouse.staging("sensor_readings")
    rejects_table = warehouse.rejects("sensor_readings")
    run_concurrently(
        warehouse.spark,
        lambda: staging_table.replace(valid_readings(readings)),
        lambda: rejects_table.replace(rejected_readings(readings)),
    )
    all_readings = rejects_table.read().unionByName(
        staging_table.read(), allowMissingColumns=True
    )
    return all_readings.groupBy("source_file").agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(F.col("reason") == reason).alias(f"{reason}_rows")
            for reason in REJECT_REASONS
        ),
        F.count_if(F.col("reason").isNull()).alias("kept_rows"),
    )


def zone_days(warehouse: Warehouse) -> Table:
    """Return the table of daily means per zone, with exact totals for merging late-arriving data."""
    return warehouse.running("zone_days", _ZONE_DAYS_SCHEMA, partition_by=["month"])


def merge_readings(warehouse: Warehouse, readings: DataFrame, delivery: str) -> None:
    """Idempotently upsert a delivery into :func:`zone_days`, rewriting only affected months."""
    table = zone_days(warehouse)
    delivery_number = F.lit(len(table.batches()) + 1)
    updates = daily_totals(valid_readings(readings)).withColumns(
        {
            "first_delivery": delivery_number,
            "last_delivery": delivery_number,
            "month": month_key(F.col("measurement_date")),
        }
    )
    rejects_table = warehouse.rejects("delivered_readings")
    run_concurrently(
        warehouse.spark,
        lambda: upsert(table, updates, _merge_zone_days, delivery),
        lambda: rejects_table.append_small(rejected_readings(readings), delivery),
    )


def _merge_zone_days(rows: DataFrame) -> DataFrame:
    return with_daily_means(
        rows.groupBy("month", "measurement_date", "zone_name").agg(
            F.sum("reading_count").alias("reading_count"),
            merge_totals(F.col("temperature_total")).alias("temperature_total"),
            merge_totals(F.col("humidity_total")).alias("humidity_total"),
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
        )
    )


def read_last_merge(warehouse: Warehouse) -> DataFrame:
    """Read :func:`zone_days`, tagging each row with the latest delivery's ``merge_action``."""
    latest_delivery = len(zone_days(warehouse).batches())
    action = (
        F.when(F.col("last_delivery") < latest_delivery, "kept")
        .when(F.col("first_delivery") < latest_delivery, "updated")
        .otherwise("inserted")
    )
    return zone_days(warehouse).read().withColumn("merge_action", action)
