"""Queries over the sensor readings table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import serving
from spokehouse.analytics import climate
from spokehouse.operators.readings import (
    get_zone_climate,
    daily_climate,
    latest_temperatures,
    valid_readings,
)
from spokehouse.plans import deliveries, lake_facts
from spokehouse.plans.loading import add_dimension_members
from spokehouse.queries import inputs
from spokehouse.session import materialize
from spokehouse.warehouse import Warehouse


def fact_temperature_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily means per zone into the fact table and return them with zone names and IDs."""
    warehouse = Warehouse.scratch(spark)
    lake_facts.load_readings(warehouse, inputs.readings(spark, data_dir))
    return serving.climate_facts(warehouse).select(
        "datekey", "zone_name", "zone_id", "avg_temperature_c", "avg_humidity_percent"
    )


def warehouse_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of daily mean temperatures from the star schema."""
    warehouse = Warehouse.scratch(spark)
    lake_facts.load_temperature_facts(
        warehouse, daily_climate(inputs.readings(spark, data_dir))
    )
    return serving.temperature_history(warehouse)


def latest_zone_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily mean temperature for each zone."""
    return latest_temperatures(daily_climate(inputs.readings(spark, data_dir)))


def zone_day_climate(
    spark: SparkSession,
    data_dir: str,
    zone_name: str = "A1",
    day: datetime.date = datetime.date(2023, 1, 1),
) -> DataFrame:
    """Return the mean temperature and humidity for the given zone and day."""
    # Unlike a filter on the parsed timestamp, this predicate is pushed down to the scan
    # and skips row groups for other days.
    day_filter = F.col("reading_time").startswith(day.isoformat())
    readings = inputs.readings(spark, data_dir).where(day_filter)
    return get_zone_climate(daily_climate(readings), zone_name, day)


def zone_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone dimension by arrival month and return each zone's ID and first load month."""
    warehouse = Warehouse.scratch(spark)
    month = F.trunc(F.to_date("received_at"), "month").alias("month")
    readings = valid_readings(inputs.readings(spark, data_dir))
    zones_by_month = materialize(readings.select(month, "zone_name").distinct())
    for load_month in sorted(zones_by_month.agg(F.collect_set("month")).first()[0]):
        zones = zones_by_month.where(F.col("month") == load_month)
        add_dimension_members(
            warehouse, "dim_warehouse_zone", zones, batch=load_month.isoformat()
        )
    zone_dim = warehouse.table("dim_warehouse_zone").read_with_batch()
    return zone_dim.select(
        "zone_name", "zone_id", F.to_date("batch").alias("load_month")
    )


def late_readings_merge(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: datetime.date = datetime.date(2023, 4, 1),
) -> DataFrame:
    """Merge two batches split at ``cutoff_date`` and return daily means with their merge action."""
    warehouse = Warehouse.scratch(spark)
    readings = inputs.readings(spark, data_dir)
    is_before_cutoff = F.col("received_at") < F.lit(cutoff_date).cast("timestamp_ntz")
    deliveries.merge_readings(warehouse, readings.where(is_before_cutoff), "first")
    deliveries.merge_readings(warehouse, readings.where(~is_before_cutoff), "second")
    return deliveries.read_last_merge(warehouse).select(
        *deliveries.DAILY_MEAN_COLUMNS, "merge_action"
    )


def sensor_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid readings and return reject counts by reason for each file."""
    readings = inputs.readings(spark, data_dir)
    return deliveries.quarantine_readings(Warehouse.scratch(spark), readings)


def zone_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a zone's mean temperature deviates from its trailing 7-day baseline."""
    return climate.detect_temperature_anomalies(
        daily_climate(inputs.readings(spark, data_dir))
    )


def zone_warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which a zone was well above its mean temperature."""
    return climate.detect_warm_spells(valid_readings(inputs.readings(spark, data_dir)))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours between a zone's consecutive readings."""
    return climate.detect_outages(valid_readings(inputs.readings(spark, data_dir)))


def approx_zone_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate lower, median and upper temperature quantiles for each zone."""
    return climate.compute_temperature_quantiles(
        valid_readings(inputs.readings(spark, data_dir))
    )
