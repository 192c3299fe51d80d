"""Forecasts of zone temperatures and of product demand."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.sales import ReadTable, dated_lines
from spokehouse.session import materialize

# Window lengths for a zone's short-term and long-term moving average temperatures.
LOOKBACK_DAYS = (7, 90)
TREND_YEARS = 5
YEARLY_DECAY = 0.9

_MONTHS_PER_YEAR = 12


def forecast_temperatures(climate_df: DataFrame, test_from: datetime.date) -> DataFrame:
    """Forecast daily means one day ahead from ``test_from`` onwards, training on earlier days.

    A single regression for all zones predicts the day-over-day change from the differences between
    the zone's moving averages and its previous day's temperature. Zone identity is not a feature,
    so the model also applies to new zones.
    """
    zone_window = Window.partitionBy("zone_name").orderBy(
        F.unix_date("measurement_date")
    )
    previous_temp = F.col("previous_c")
    moving_avg_deltas = (
        F.avg("actual_c").over(zone_window.rangeBetween(-n, -1)) - previous_temp
        for n in LOOKBACK_DAYS
    )
    features_df = materialize(
        climate_df.selectExpr(
            "zone_name", "measurement_date", "avg_temperature_c AS actual_c"
        )
        .dropna(subset="actual_c")
        .withColumn(
            "previous_c", F.max("actual_c").over(zone_window.rangeBetween(-1, -1))
        )
        .withColumn("features", F.array(*moving_avg_deltas))
        .where(previous_temp.isNotNull())
    ).withColumn("features", array_to_vector("features"))

    is_train = F.col("measurement_date") < test_from
    train_df = features_df.where(is_train).withColumn(
        "label", F.col("actual_c") - previous_temp
    )
    if train_df.isEmpty():
        predictions_df = features_df.withColumn("prediction", F.lit(0.0))
    else:
        predictions_df = (
            LinearRegression(fitIntercept=False, solver="normal")
            .fit(train_df)
            .transform(features_df)
        )
    return predictions_df.where(~is_train).select(
        "zone_name",
        "measurement_date",
        "actual_c",
        "previous_c",
        (previous_temp + F.col("prediction")).alias("predicted_c"),
    )


def forecast_demand(read: ReadTable, year: int) -> DataFrame:
    """Forecast monthly unit sales per product for ``year`` from earlier orders.

    Most products have sales too sparse to estimate their own trend or seasonality. Both are
    estimated from catalogue-wide monthly units, and the forecast is allocated top-down by each
    product's share of historical sales, with recent years weighted more heavily.
    """
    products_df = read("raw_product").select("productid")
    monthly_sales_df = materialize(
        dated_lines(read)
        .withColumns({"year": F.year("orderdate"), "month": F.month("orderdate")})
        .groupBy("productid", "year", "month")
        .agg(F.zeroifnull(F.sum("orderqty")).alias("units"))
        .join(products_df, "productid", "left_semi")
    )
    history_df = monthly_sales_df.where(F.col("year") < year).withColumn(
        "age", year - 1 - F.col("year")
    )
    weighted_units = F.sum(F.col("units") * F.pow(YEARLY_DECAY, "age"))
    weights_df = history_df.groupBy("productid").agg(weighted_units.alias("weight"))
    demand_factor = F.element_at(
        F.lit(_estimate_monthly_demand_factors(history_df)), F.col("month")
    )

    actuals_df = (
        monthly_sales_df.where(F.col("year").isin(year, year - 1))
        .groupBy("productid", "month")
        .agg(
            F.sum(F.when(F.col("year") == year, F.col("units"))).alias("actual_units"),
            F.sum(F.when(F.col("year") < year, F.col("units"))).alias(
                "last_year_units"
            ),
        )
    )
    return (
        products_df.join(weights_df, "productid", "left")
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(_MONTHS_PER_YEAR))))
        .join(actuals_df, ["productid", "month"], "left")
        .select(
            "productid",
            "month",
            F.zeroifnull("actual_units").alias("actual_units"),
            F.zeroifnull("last_year_units").alias("last_year_units"),
            F.greatest(F.lit(0.0), F.col("weight") * demand_factor).alias(
                "forecast_units"
            ),
        )
    )


def _estimate_monthly_demand_factors(history_df: DataFrame) -> list[float]:
    """Return each forecast month's expected units per decay-weighted unit of historical sales."""
    monthly_totals = history_df.groupBy("age", "month").sum("units").collect()
    units = np.zeros(
        (max((age for age, _, _ in monthly_totals), default=0) + 1, _MONTHS_PER_YEAR)
    )
    for age, month, units_sold in monthly_totals:
        units[age, month - 1] = max(units_sold, 0)
    weighted_units = YEARLY_DECAY ** np.arange(len(units)) @ units
    if not weighted_units.any():
        return [0.0] * _MONTHS_PER_YEAR

    yearly_totals = units[:TREND_YEARS].sum(axis=1)
    trend = np.polyfit(
        np.arange(len(yearly_totals)), yearly_totals, deg=min(1, len(yearly_totals) - 1)
    )
    next_year_total = max(np.polyval(trend, -1), 0.0)
    seasonality = weighted_units / weighted_units.sum()
    return (next_year_total * seasonality / weighted_units.sum()).tolist()
