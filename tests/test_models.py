"""Tests that models outperform their baselines on held-out data without data leakage."""

import logging
import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from spokehouse.models import classifier, evaluation, forecasts
from spokehouse.models.climate_classes import cluster_climate_zones
from spokehouse.models.topics import fit_topics, extract_content_words
from spokehouse.operators.sales import override_tables
from spokehouse.queries import inputs, models, sales_sql, sensors_sql
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
    write_tables,
)

ZONE_READINGS_SCHEMA = "zone_name string, temperature_c double, humidity_percent double"


def sum_squared_errors(df, actual_col, prediction_col):
    return df.agg(F.sum(F.pow(F.col(actual_col) - F.col(prediction_col), 2))).first()[0]


def test_classifier_beats_majority_class_baseline_and_can_be_reloaded(
    spark, medium_dir, tmp_path, caplog
):
    path = str(tmp_path / "model")
    with caplog.at_level(logging.INFO, "spokehouse"):
        predictions_df = models.sentiment_classifier(spark, medium_dir, model_path=path)
    test_rows = [row[2:] for row in collect_rows(predictions_df) if row[1] == "test"]
    correct_count = sum(label == predicted for label, predicted in test_rows)
    majority_count = max(Counter(label for label, _ in test_rows).values())
    assert (correct_count - majority_count) / len(test_rows) >= 0.3
    assert f"'accuracy': {correct_count / len(test_rows)}" in caplog.text

    reloaded_df = classifier.predict_labels(
        PipelineModel.load(path), inputs.posts(spark, medium_dir)
    )
    columns = ("post_id", "predicted_label")
    assert_rows_equal(
        reloaded_df.select(*columns), collect_rows(predictions_df.select(*columns))
    )


def test_classifier_trains_only_on_labelled_posts_before_cutoff(spark):
    # Synthetic posts. The test labels contradict and outnumber the training labels.
    train_date = date(2023, 3, 31)
    cutoff_date = date(2023, 4, 1)
    posts = [
        ("ace", train_date, " POSITIVE"),
        ("not ace", train_date, "neutral"),
        *[("ace", cutoff_date, "Negative")] * 3,
        ("ace", None, "Negative"),
        ("not ace", train_date, "mixed"),
        (" ", train_date, "Negative"),
    ]
    posts_df = spark.createDataFrame(
        posts, "tweet_text string, collected_at date, hand_label string"
    )
    split_df = classifier.split_posts(posts_df, cutoff_date)
    predictions_df = classifier.predict_labels(
        classifier.train_classifier(split_df), split_df
    )
    expected = [("train", "Positive"), ("train", "Neutral"), ("unlabelled", "Neutral")]
    assert_rows_equal(
        predictions_df.select("split", "predicted_label"),
        expected + [("test", "Positive")] * 4,
    )


def test_climate_clustering_cost_is_near_optimal(spark):
    rng = random.Random(8)
    zones = [(f"z{n}", rng.uniform(-20, 25), rng.uniform(30, 90)) for n in range(9)]
    actual = collect_rows(
        cluster_climate_zones(spark.createDataFrame(zones, ZONE_READINGS_SCHEMA))
    )
    means = np.array([row[1:3] for row in actual])
    points = (means - means.mean(axis=0)) / means.std(axis=0)

    def compute_cost(labels):
        clusters = (points[np.array(labels) == label] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert compute_cost([row[3] for row in actual]) <= 1.1 * min(
        map(compute_cost, product(range(3), repeat=9))
    )


@pytest.mark.parametrize(
    ("temperatures", "classes"),
    [
        ([5.0], [1]),
        ([5.0, 5.0], [1, 1]),
        ([9.0, 1.0, 9.0], [2, 1, 2]),
        ([3.0, 1.0, 2.0], [3, 1, 2]),
    ],
)
def test_cluster_count_does_not_exceed_distinct_climates(spark, temperatures, classes):
    zones = [(str(i), value, 50.1) for i, value in enumerate(temperatures)]
    clusters_df = cluster_climate_zones(
        spark.createDataFrame([*zones, ("dry", 1.0, None)], ZONE_READINGS_SCHEMA)
    )
    assert [row[3] for row in sorted(collect_rows(clusters_df))] == classes


def test_clusters_are_numbered_by_ascending_temperature(spark, data_dir, duck):
    clusters_df = models.zone_climate_clusters(spark, data_dir)
    assert_matches_sql(clusters_df.drop("cluster_no"), duck, sensors_sql.ZONE_MEANS)
    cluster_means = collect_rows(
        clusters_df.groupBy("cluster_no").avg("mean_temperature_c")
    )
    assert [
        cluster_no for cluster_no, _ in sorted(cluster_means, key=lambda row: row[1])
    ] == [1, 2, 3]


def test_temperature_forecast_beats_previous_day_baseline(spark, medium_dir):
    forecast_df = models.zone_temperature_forecast(spark, medium_dir)
    assert_matches_sql(
        forecast_df.drop("predicted_c"),
        connect_duckdb(medium_dir),
        sensors_sql.HELD_OUT_DAYS,
    )
    baseline_sse = sum_squared_errors(forecast_df, "actual_c", "previous_c")
    assert (
        sum_squared_errors(forecast_df, "actual_c", "predicted_c") < 0.9 * baseline_sse
    )


def run_forecast(spark, temperatures, holdout_days=3):
    days = [date(2023, 1, 1) + timedelta(n) for n in range(len(temperatures))]
    climate_df = spark.createDataFrame(
        [("A", day, value) for day, value in zip(days, temperatures)],
        "zone_name string, measurement_date date, avg_temperature_c double",
    )
    forecast_df = forecasts.forecast_temperatures(
        climate_df, test_from=days[-holdout_days]
    )
    return [row[-1] for row in sorted(collect_rows(forecast_df))]


def test_temperature_forecast_ignores_same_day_and_future_values(spark):
    history = [20.0 + (n * 7) % 5 for n in range(30)]
    normal, hot = (
        run_forecast(spark, [*history, 21.0, value, value]) for value in (20.0, 80.0)
    )
    assert normal[:2] == pytest.approx(hot[:2])
    assert normal[2] != pytest.approx(hot[2])


def test_forecast_falls_back_to_previous_day_for_constant_or_empty_history(spark):
    assert run_forecast(spark, [4.0] * 9 + [5.0, 6.0, 7.0]) == [4.0, 5.0, 6.0]
    assert run_forecast(spark, [4.0, 5.0, 6.0]) == [4.0, 5.0]
    assert np.isfinite(run_forecast(spark, [4.0, 9.0, 5.0, 6.0, 7.0])).all()


def test_demand_forecast_beats_previous_year_baseline_without_leakage(
    spark, medium_dir
):
    forecast_df = models.product_demand_forecast(spark, medium_dir)
    observed_df = forecast_df.drop("forecast_units")
    assert_matches_sql(
        observed_df, connect_duckdb(medium_dir), sales_sql.MONTHLY_UNITS_2025
    )
    baseline_sse = sum_squared_errors(forecast_df, "actual_units", "last_year_units")
    assert (
        sum_squared_errors(forecast_df, "actual_units", "forecast_units")
        < 0.7 * baseline_sse
    )

    read_table = inputs.order_tables(spark, medium_dir)
    train_df = read_table("raw_salesorderheader").where(F.year("orderdate") < 2025)
    no_holdout_df = forecasts.forecast_demand(
        override_tables(read_table, raw_salesorderheader=train_df), 2025
    )
    assert_rows_equal(
        no_holdout_df.drop("actual_units"),
        collect_rows(forecast_df.drop("actual_units")),
    )


def test_metrics_are_appended_for_each_run(spark, warehouse):
    df = spark.createDataFrame(
        [(1, 2.0, 4), (3, 2.0, 0)], "actual int, guess double, naive int"
    )
    for _ in range(2):
        rmse = evaluation.compute_forecast_rmse(df, "actual", "guess", "naive")
        metrics = evaluation.report(warehouse, "example", rmse)
    assert metrics == {"rows": 2, "forecast_rmse": 1.0, "baseline_rmse": 3.0}
    assert_rows_equal(
        warehouse.metrics("example").read().drop("evaluated_at"), [(2, 1.0, 3.0)] * 2
    )


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    # Synthetic posts, each with four words sampled from a single topic.
    rng = random.Random(9)
    vocabularies = [
        "tent pole peg canvas zipper groundsheet".split(),
        "chain gear pedal crank cassette derailleur".split(),
        "refund invoice warranty courier parcel receipt".split(),
    ]
    texts = [
        f"the {' '.join(rng.sample(vocabularies[n % 3], 4))}" for n in range(600)
    ] + ["the?", " "]
    posts = [{"post_id": i, "tweet_text": text} for i, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, {"social_posts": posts})
    *assigned_rows, unassigned_row = sorted(
        collect_rows(models.post_topics(spark, data_dir))
    )
    assert unassigned_row == (600, None, None, None)
    for post_id, _, topic_weight, top_words in assigned_rows:
        assert top_words.split()[0] in vocabularies[post_id % 3]
        assert 0 < topic_weight <= 1


def make_posts_with_unique_words(spark, num_posts, words_per_post):
    """Generate synthetic posts in which no word occurs twice."""
    word_expr = (
        "concat('qq', translate(string(id * 100 + place), '0123456789', 'abcdefghij'))"
    )
    text_expr = f"array_join(transform(sequence(1, {words_per_post}), place -> {word_expr}), ' ')"
    return spark.range(num_posts, numPartitions=2).selectExpr(
        "id post_id", f"{text_expr} tweet_text"
    )


def test_fit_topics_uses_every_token_in_each_iteration(spark):
    posts_df = make_posts_with_unique_words(spark, 11_000, 2)
    tokens_df = extract_content_words(
        posts_df.withColumn("tweet_text", F.expr("tweet_text || ' bell bell'"))
    )
    assert fit_topics(tokens_df, topics=3, steps=1, seed=0).sum() == pytest.approx(
        4 * 11_000
    )


def test_classifier_counts_every_token_regardless_of_vocabulary_size(spark):
    posts_df = make_posts_with_unique_words(spark, 3000, 99)
    train_df = posts_df.withColumns(
        {"split": F.lit("train"), "known_label": F.lit("Neutral")}
    )
    features_df = classifier.train_classifier(train_df).transform(posts_df)
    nonzero_count = features_df.agg(
        F.sum(F.size(F.unwrap_udt("features")["indices"]))
    ).first()[0]
    assert nonzero_count > 0.999 * 3000 * 99 > classifier.TOKEN_SLOTS


def test_classifier_trained_on_one_post_always_predicts_its_label(spark):
    posts_df = make_posts_with_unique_words(spark, 3, 4)
    train_df = posts_df.limit(1).withColumns(
        {"split": F.lit("train"), "known_label": F.lit("Negative")}
    )
    predictions_df = classifier.predict_labels(
        classifier.train_classifier(train_df), posts_df
    )
    assert_rows_equal(
        predictions_df.select("predicted_label").distinct(), [("Negative",)]
    )
