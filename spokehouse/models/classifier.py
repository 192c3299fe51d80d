"""Sentiment classifier trained on hand-labelled posts to cover slang missing from the lexicon."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.sentiment import NEGATORS
from spokehouse.functions.text import normalize_label
from spokehouse.operators.posts import filter_non_blank
from spokehouse.schemas import SENTIMENT_CATEGORIES
from spokehouse.session import materialize

# Feature hashing bounds the model size without truncating the vocabulary.
TOKEN_SLOTS = 1 << 18

# Matches a word with any preceding negator, so "not bad" differs from "bad", or a single symbol
# such as an emoji.
_TOKEN_PATTERN = rf"(?:\b(?:{'|'.join(NEGATORS)}) )?\p{{L}}+|\S"


def split_posts(posts_df: DataFrame, test_from: datetime.date) -> DataFrame:
    """Add ``known_label`` and ``split`` (train, test or unlabelled) to the non-blank posts."""
    label = normalize_label(F.col("hand_label"))
    split = (
        F.when(F.col("known_label").isNull(), "unlabelled")
        .when(F.to_date("collected_at") < test_from, "train")
        .otherwise("test")
    )
    known_label = F.when(label.isin(*SENTIMENT_CATEGORIES), label)
    return (
        filter_non_blank(posts_df)
        .withColumn("known_label", known_label)
        .withColumn("split", split)
    )


def train_classifier(split_df: DataFrame) -> PipelineModel:
    """Fit naive Bayes on the training split. It only needs counts, so training is not iterative.

    The model can be saved and reloaded with ``PipelineModel.load``. If the training split is empty,
    the model predicts Neutral for every post.
    """
    train_df = materialize(
        split_df.where(F.col("split") == "train").select("tweet_text", "known_label")
    )
    label_counts = dict(train_df.groupBy("known_label").count().collect())
    if not (labels := sorted(label_counts)):
        fallback_sql = "SELECT *, 'Neutral' AS predicted_label FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=fallback_sql)])
    # Smoothing over many empty hash buckets would bias every token towards the majority class.
    # Balance the classes during training, then restore their priors through the thresholds.
    class_weights = [
        max(label_counts.values()) / label_counts[label] for label in labels
    ]
    stages = [
        RegexTokenizer(
            inputCol="tweet_text",
            outputCol="tokens",
            pattern=_TOKEN_PATTERN,
            gaps=False,
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            binary=True,
            numFeatures=TOKEN_SLOTS,
        ),
        NaiveBayes(
            weightCol="weight",
            thresholds=class_weights,
            probabilityCol="",
            rawPredictionCol="",
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_label", labels=labels
        ),
    ]
    label_index = F.array_position(F.lit(labels), F.col("known_label")) - 1
    weighted_df = train_df.withColumns(
        {"label": label_index, "weight": F.lit(class_weights)[label_index]}
    )
    return Pipeline(stages=stages).fit(weighted_df)


def predict_labels(model: PipelineModel, posts_df: DataFrame) -> DataFrame:
    """Add a ``predicted_label`` to the non-blank posts."""
    return model.transform(filter_non_blank(posts_df)).select(
        *posts_df.columns, "predicted_label"
    )
