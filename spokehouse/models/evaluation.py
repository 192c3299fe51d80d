"""Model evaluation on held-out data and persistence of the resulting metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.session import materialize
from spokehouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def compute_forecast_rmse(
    df: DataFrame, actual_col: str, forecast_col: str, baseline_col: str
) -> DataFrame:
    """Return one row with the root mean squared error of a forecast and of its naive baseline."""
    prediction_cols = {"forecast_rmse": forecast_col, "baseline_rmse": baseline_col}
    return df.agg(
        F.count("*").alias("rows"),
        *(
            F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col(actual_col), 2))).alias(
                metric_name
            )
            for metric_name, prediction_col in prediction_cols.items()
        ),
    )


def compute_label_accuracy(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the accuracy of the predictions and of a majority-class baseline."""
    label_counts_df = df.groupBy(label_col).agg(
        F.count("*").alias("labelled"),
        F.count_if(F.col(label_col) == F.col(prediction_col)).alias("right"),
    )
    return label_counts_df.agg(
        F.zeroifnull(F.sum("labelled")).alias("rows"),
        (F.sum("right") / F.sum("labelled")).alias("accuracy"),
        (F.max("labelled") / F.sum("labelled")).alias("baseline_accuracy"),
    )


def report(
    warehouse: Warehouse, model_name: str, metrics_df: DataFrame
) -> dict[str, float]:
    """Append a row of metrics to the model's metrics table, log it and return it as a dict."""
    metrics_df = materialize(metrics_df)
    warehouse.metrics(model_name).append(
        metrics_df.withColumn("evaluated_at", F.current_timestamp())
    )
    metrics = metrics_df.first().asDict()
    log.info("%s: %s", model_name, metrics)
    return metrics
