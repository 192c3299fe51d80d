"""Clustering of zones into climate classes, such as freezers, coolers and halls."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.means import mean, total
from spokehouse.session import materialize, run_concurrently

_MEAN_FEATURES = {
    "mean_temperature_c": "temperature_c",
    "mean_humidity_percent": "humidity_percent",
}


def cluster_climate_zones(
    valid_readings_df: DataFrame, num_clusters: int = 3, num_restarts: int = 5
) -> DataFrame:
    """Cluster zones by their standardised means, with ``cluster_no`` 1 as the coldest cluster.

    K-means can converge to a poor local optimum, so the best of ``num_restarts`` fits is used.
    """
    mean_exprs = (
        mean(total(F.col(measure))).alias(name)
        for name, measure in _MEAN_FEATURES.items()
    )
    zones_df = materialize(
        valid_readings_df.groupBy("zone_name").agg(*mean_exprs).dropna()
    )
    num_zones, *feature_stats = zones_df.agg(
        F.count("*"),
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _MEAN_FEATURES),
    ).first()
    if num_zones <= 1:
        return zones_df.withColumn("cluster_no", F.lit(1))

    z_scores = (
        (F.col(name) - avg) / (stddev or 1.0)
        for name, (avg, stddev) in zip(_MEAN_FEATURES, feature_stats)
    )
    features_df = zones_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    fit_jobs = (
        partial(KMeans(k=num_clusters, seed=seed).fit, features_df)
        for seed in range(num_restarts)
    )
    best_model = min(
        run_concurrently(zones_df.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_numbers = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    return best_model.transform(features_df).select(
        *zones_df.columns, cluster_numbers[F.col("prediction")].alias("cluster_no")
    )
