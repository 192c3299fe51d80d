"""Streaming aggregations of sensor readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.means import finite_or_null
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.readings import valid_readings
from spokehouse.plans.deliveries import merge_readings
from spokehouse.plans.loading import upsert
from spokehouse.sources.tables import Table
from spokehouse.streaming.batches import start_stream
from spokehouse.warehouse import Warehouse

_CURRENT_CLIMATE_SCHEMA = """
    zone_name string, last_seen timestamp_ntz, temperature_c double, temperature_at timestamp_ntz,
    humidity_percent double, humidity_at timestamp_ntz"""

# Maps each measure to its event-time column.
_MEASURE_TIMESTAMP_COLUMNS = {
    "temperature_c": "temperature_at",
    "humidity_percent": "humidity_at",
}


def stream_daily_means(
    warehouse: Warehouse, readings_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily means in ``zone_days``, including arbitrarily late data."""
    return start_stream(
        warehouse,
        "daily_means",
        readings_df,
        partial(merge_readings, warehouse),
        interval,
    )


def current_climate(warehouse: Warehouse) -> Table:
    """Return the table of the latest temperature and latest humidity, one row per zone."""
    return warehouse.running("current_climate", _CURRENT_CLIMATE_SCHEMA)


def stream_current_climate(
    warehouse: Warehouse, readings_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert readings into :func:`current_climate`. Late data never overwrites a newer reading."""
    states_df = valid_readings(readings_df).select(
        "zone_name",
        *_MEASURE_TIMESTAMP_COLUMNS,
        *(
            F.col("measured_at").alias(time_col)
            for time_col in ("last_seen", *_MEASURE_TIMESTAMP_COLUMNS.values())
        ),
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        upsert(
            current_climate(warehouse),
            _filter_latest_readings(batch_df),
            _newest_per_zone,
            batch,
        )

    return start_stream(
        warehouse, "current_climate", states_df, process_batch, interval
    )


def _filter_latest_readings(readings_df: DataFrame) -> DataFrame:
    """Keep readings at each zone's latest timestamp, overall or among a measure's finite values.

    :func:`_newest_per_zone` sorts all of its input, whereas the max timestamps need only a hash
    aggregate with one row per zone. Joining on both zone and timestamp avoids skew from busy zones.
    """
    event_time = F.col("last_seen")
    measure_times = (
        F.max(F.when(finite_or_null(F.col(name)).isNotNull(), event_time))
        for name in _MEASURE_TIMESTAMP_COLUMNS
    )
    zone_times_df = readings_df.groupBy("zone_name").agg(
        F.array(F.max(event_time), *measure_times).alias("times")
    )
    latest_keys_df = zone_times_df.select(
        "zone_name", F.explode(F.array_distinct("times")).alias("last_seen")
    )
    return readings_df.join(
        broadcast_if_small(latest_keys_df), latest_keys_df.columns, "left_semi"
    )


def _newest_per_zone(states_df: DataFrame) -> DataFrame:
    """Return the latest finite value of each measure per zone, breaking ties by highest value."""
    agg_exprs = [F.max("last_seen").alias("last_seen")]
    for measure, time_col in _MEASURE_TIMESTAMP_COLUMNS.items():
        latest = F.max(
            F.when(
                finite_or_null(F.col(measure)).isNotNull(), F.struct(time_col, measure)
            )
        )
        agg_exprs += [latest[measure].alias(measure), latest[time_col].alias(time_col)]
    return states_df.groupBy("zone_name").agg(*agg_exprs)
