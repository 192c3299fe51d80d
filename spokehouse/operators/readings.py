"""Parse sensor readings from CSV, validate them, and aggregate daily averages per zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.dates import is_valid_timestamp
from spokehouse.functions.means import finite_or_null, rounded_mean, total
from spokehouse.sources import delimited
from spokehouse.sources.documents import decode_files

# Maps each output column to its CSV header name.
SENSOR_HEADERS = {
    "reading_time": "timestamp",
    "zone_id": "zone_id",
    "temperature_c": "temperature_c",
    "humidity_percent": "humidity_percent",
    "reading_date": "date",
    "temperature": "temperature",
}

REJECT_REASONS = ("no_time", "bad_time", "no_zone")

_MEASURES = ("temperature_c", "humidity_percent", "temperature")
_CLIMATE_COLUMNS = (
    "measurement_date",
    "zone_name",
    "avg_temperature_c",
    "avg_humidity_percent",
)


def scan_sensor_files(routed_files: DataFrame) -> DataFrame:
    """Parse sensor files into one row per data line, mapping columns by each file's header.

    An unreadable file produces a single row with the cause in ``error``.
    """
    texts = decode_files(
        routed_files.where(F.col("domain") == "sensors"), plain=["csv"]
    )
    records = F.col("records")
    files = texts.withColumn(
        "records", delimited.records(F.col("text"), multiline=False)
    ).select(
        "path",
        "error",
        delimited.header_positions(records, [*SENSOR_HEADERS.values()]).alias(
            "positions"
        ),
        delimited.data_records(records).alias("records"),
    )
    lines = (
        delimited.explode_records(files)
        .where(F.col("record").isNotNull() | F.col("error").isNotNull())
        .withColumn("cells", delimited.cells(F.col("record")))
    )
    cells = (
        delimited.cell_at(F.col("cells"), F.col("positions")[i]).alias(column)
        for i, column in enumerate(SENSOR_HEADERS)
    )
    return lines.select("path", *cells, "error").withColumns(
        {measure: _parse_number(F.col(measure)) for measure in _MEASURES}
    )


def _parse_number(cell: Column) -> Column:
    # A plain cast also accepts Java numeric literals, so it would parse "70F" as 70.
    return F.when(~cell.rlike("[dDfFxX]"), finite_or_null(cell.try_cast("double")))


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a valid timestamp (``measured_at``) and a zone (``zone_name``)."""
    raw_time = F.col("reading_time")
    return (
        readings.where(F.col("zone_id").isNotNull() & is_valid_timestamp(raw_time))
        .withColumn("measured_at", raw_time.try_cast("timestamp_ntz"))
        .withColumnRenamed("zone_id", "zone_name")
    )


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Return invalid readings as is, adding the first matching reason in ``REJECT_REASONS``."""
    raw_time = F.col("reading_time")
    reject_conditions = (
        raw_time.isNull(),
        ~is_valid_timestamp(raw_time),
        F.col("zone_id").isNull(),
    )
    reason = F.coalesce(*map(F.when, reject_conditions, REJECT_REASONS))
    return readings.withColumn("reason", reason).where(F.col("reason").isNotNull())


def daily_totals(valid_df: DataFrame) -> DataFrame:
    """Compute the reading count and exact temperature and humidity totals per day and zone."""
    return valid_df.groupBy(
        F.to_date("measured_at").alias("measurement_date"), "zone_name"
    ).agg(
        F.count("*").alias("reading_count"),
        total(F.col("temperature_c")).alias("temperature_total"),
        total(F.col("humidity_percent")).alias("humidity_total"),
    )


def with_daily_means(totals: DataFrame) -> DataFrame:
    """Add mean temperature and humidity, rounded to two decimals, to :func:`daily_totals`."""
    return totals.withColumns(
        {
            "avg_temperature_c": rounded_mean(F.col("temperature_total")),
            "avg_humidity_percent": rounded_mean(F.col("humidity_total")),
        }
    )


def daily_climate(readings: DataFrame) -> DataFrame:
    """Compute mean temperature and humidity per day and zone, excluding invalid readings."""
    return with_daily_means(daily_totals(valid_readings(readings))).select(
        *_CLIMATE_COLUMNS
    )


def get_zone_climate(
    climate: DataFrame, zone_name: str, day: datetime.date
) -> DataFrame:
    """Return the daily means for the given zone and day."""
    condition = (F.col("zone_name") == zone_name) & (F.col("measurement_date") == day)
    return climate.where(condition).select(*_CLIMATE_COLUMNS)


def latest_temperatures(climate: DataFrame) -> DataFrame:
    """Return each zone's latest measurement date and its latest non-null mean temperature."""
    temperature_date = F.when(
        F.col("avg_temperature_c").isNotNull(), F.col("measurement_date")
    )
    return climate.groupBy("zone_name").agg(
        F.max("measurement_date").alias("measurement_date"),
        F.max_by("avg_temperature_c", temperature_date).alias("avg_temperature_c"),
    )
