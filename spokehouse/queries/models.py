"""Queries that train a model and apply it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.models import classifier, evaluation, forecasts
from spokehouse.models.climate_classes import cluster_climate_zones
from spokehouse.models.topics import assign_dominant_topics
from spokehouse.operators.readings import daily_climate, valid_readings
from spokehouse.queries import inputs
from spokehouse.session import materialize, run_concurrently, scratch_path
from spokehouse.warehouse import Warehouse

# Default train/test cutoff: posts and readings on or after this date are held out.
TEST_START_DATE = datetime.date(2023, 4, 1)


def sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    test_start_date: datetime.date = TEST_START_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Train a sentiment model on manual labels, save it to a new path and classify every post."""
    posts_df = classifier.split_posts(inputs.posts(spark, data_dir), test_start_date)
    model = classifier.train_classifier(posts_df)
    predictions_df = classifier.predict_labels(model, posts_df)
    test_df = predictions_df.where(F.col("split") == "test")
    accuracy = evaluation.compute_label_accuracy(
        test_df, "known_label", "predicted_label"
    )
    run_concurrently(
        spark,
        lambda: model.save(model_path or scratch_path(spark, "sentiment-model")),
        lambda: evaluation.report(
            Warehouse.scratch(spark), "sentiment_classifier", accuracy
        ),
    )
    return predictions_df.select("post_id", "split", "known_label", "predicted_label")


def zone_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the zones into three climate clusters, numbered from coldest to warmest."""
    return cluster_climate_zones(valid_readings(inputs.readings(spark, data_dir)))


def zone_temperature_forecast(
    spark: SparkSession, data_dir: str, test_start_date: datetime.date = TEST_START_DATE
) -> DataFrame:
    """Return each held-out daily mean temperature with its forecast from the preceding days."""
    climate_df = daily_climate(inputs.readings(spark, data_dir))
    forecast_df = forecasts.forecast_temperatures(climate_df, test_start_date)
    rmse = evaluation.compute_forecast_rmse(
        forecast_df, "actual_c", "predicted_c", "previous_c"
    )
    evaluation.report(Warehouse.scratch(spark), "temperature_forecast", rmse)
    return forecast_df


def product_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return each product's monthly units in ``year`` with the forecast from earlier orders."""
    forecast_df = materialize(
        forecasts.forecast_demand(inputs.order_tables(spark, data_dir), year)
    )
    rmse = evaluation.compute_forecast_rmse(
        forecast_df, "actual_units", "forecast_units", "last_year_units"
    )
    evaluation.report(Warehouse.scratch(spark), "demand_forecast", rmse)
    return forecast_df


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's dominant topic and that topic's top terms."""
    return assign_dominant_topics(inputs.posts(spark, data_dir))
