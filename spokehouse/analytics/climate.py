"""Warehouse climate analytics: anomalies, warm spells, sensor outages and temperature quantiles.

Readings are always pre-aggregated to hours or days before applying a window per zone, so partition
size depends on the length of a zone's history rather than its number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.dates import clock_seconds, from_clock_seconds
from spokehouse.functions.means import deviation_from_mean, finite_or_null, mean, total
from spokehouse.operators.joins import broadcast_if_small

_SECONDS_PER_HOUR = 3600


def detect_temperature_anomalies(
    climate: DataFrame,
    lookback_days: int = 7,
    min_days: int = 3,
    tolerance_c: float = 2.0,
) -> DataFrame:
    """Compare each daily mean with the zone's mean over the prior ``lookback_days`` calendar days."""
    daily_means = climate.where(F.col("avg_temperature_c").isNotNull())
    zone_window = Window.partitionBy("zone_name").orderBy(
        F.unix_date("measurement_date")
    )
    baseline = F.col("baseline")
    has_min_days = baseline["n"] >= min_days
    deviation = F.abs(deviation_from_mean(F.col("avg_temperature_c"), baseline))
    return daily_means.withColumn(
        "baseline",
        total(F.col("avg_temperature_c"), zone_window.rangeBetween(-lookback_days, -1)),
    ).select(
        "zone_name",
        "measurement_date",
        "avg_temperature_c",
        baseline["n"].cast("int").alias("baseline_days"),
        F.when(has_min_days, mean(baseline)).alias("baseline_c"),
        (has_min_days & (deviation > tolerance_c)).alias("is_anomaly"),
    )


def _filter_finite_temperatures(valid_readings: DataFrame) -> DataFrame:
    return valid_readings.where(finite_or_null(F.col("temperature_c")).isNotNull())


def detect_warm_spells(
    valid_readings: DataFrame, margin_c: float = 3.0, min_hours: int = 2
) -> DataFrame:
    """Find runs of consecutive hours whose peak exceeds the zone's mean by more than ``margin_c``.

    The readings are scanned twice so that only the small warm subset has to be sorted.
    """
    readings = _filter_finite_temperatures(valid_readings)
    temperature = F.col("temperature_c")
    baselines = readings.groupBy("zone_name").agg(total(temperature).alias("usual"))
    # Apply a cheap, slightly permissive floating-point prefilter before the exact comparison.
    cutoff = mean(F.col("usual")) + (margin_c - 0.001)
    hour = F.floor(clock_seconds(F.col("measured_at")) / _SECONDS_PER_HOUR).alias(
        "hour"
    )
    warm_hours = (
        readings.join(
            broadcast_if_small(baselines.withColumn("nearly_warm", cutoff)), "zone_name"
        )
        .where(temperature > F.col("nearly_warm"))
        .where(deviation_from_mean(temperature, F.col("usual")) > margin_c)
        .groupBy("zone_name", hour)
        .agg(F.max(temperature).alias("peak_c"))
    )
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    spell_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("zone_name").orderBy("hour")
    )
    return (
        warm_hours.withColumn("spell", spell_id)
        .groupBy("zone_name", "spell")
        .agg(
            from_clock_seconds(F.min("hour") * _SECONDS_PER_HOUR).alias("spell_start"),
            F.count("*").cast("int").alias("spell_hours"),
            F.max("peak_c").alias("peak_c"),
        )
        .where(F.col("spell_hours") >= min_hours)
        .drop("spell")
    )


def detect_outages(
    valid_readings: DataFrame, max_gap_seconds: int = 2 * _SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between a zone's consecutive readings.

    Such a gap cannot fit in a bucket of that width, so only each bucket's first and last reading
    are needed.
    """
    seconds = clock_seconds(F.col("measured_at"))
    buckets = valid_readings.groupBy(
        "zone_name", F.floor(seconds / max_gap_seconds)
    ).agg(
        F.min("measured_at").alias("next_seen"),
        F.max("measured_at").alias("period_end"),
    )
    last_seen = F.lag("period_end").over(
        Window.partitionBy("zone_name").orderBy("next_seen")
    )
    gap = clock_seconds(F.col("next_seen")) - clock_seconds(F.col("last_seen"))
    return (
        buckets.select("zone_name", last_seen.alias("last_seen"), "next_seen")
        .withColumn("gap_seconds", gap)
        .where(F.col("gap_seconds") > max_gap_seconds)
    )


def compute_temperature_quantiles(
    valid_readings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate each zone's p5, p50 and p95, with relative rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx("temperature_c", [0.05, 0.5, 0.95], accuracy)
    return (
        _filter_finite_temperatures(valid_readings)
        .groupBy("zone_name")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("temperature_c").alias("min_c"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(("p05_c", "p50_c", "p95_c"))
            ),
            F.max("temperature_c").alias("max_c"),
        )
    )
