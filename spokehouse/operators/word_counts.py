"""Aggregate analysed posts by day and build a word cloud from the daily word lists.

Three top-N limits apply: 10 words per post, 50 per day and category, and 100 in the word cloud.
From the daily level onward, a word's count is the number of posts, not of occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.words import decode_word_list, encode_word_list, is_word_list

WORDS_PER_DAY = 50
WORDS_IN_CLOUD = 100

_GROUP_COLUMNS = ("date_processed", "category_name")


def count_posts_by_word(analysed_posts: DataFrame) -> DataFrame:
    """Count posts by day, category and top word, skipping posts with a null date.

    Every post is also counted under a null sentinel word, whose row holds the group's post count
    and score sum. This computes all fact measures in a single pass over the posts.
    """
    words = F.concat(F.array(F.lit(None)), F.coalesce("top_words.word", F.array()))
    return merge_word_counts(
        analysed_posts.where(F.col("date_processed").isNotNull()).select(
            "date_processed",
            F.col("sentiment_category").alias("category_name"),
            F.explode(words).alias("word"),
            F.lit(1).alias("posts"),
            F.col("sentiment_score").isNotNull().cast("int").alias("scores"),
            F.col("sentiment_score").alias("score_sum"),
        )
    )


def merge_word_counts(word_counts: DataFrame) -> DataFrame:
    """Sum partial counts and scores by day, category and word."""
    sums = (F.sum(name).alias(name) for name in ("posts", "scores", "score_sum"))
    return word_counts.groupBy(*_GROUP_COLUMNS, "word").agg(*sums)


def daily_sentiment(word_counts: DataFrame, limit: int = WORDS_PER_DAY) -> DataFrame:
    """Compute the post count, mean score and top words per day and category."""
    is_word = F.col("word").isNotNull()
    # Spark applies the window limit before the shuffle, so few rows per group are shuffled.
    window = Window.partitionBy(*_GROUP_COLUMNS).orderBy(
        is_word, F.desc("posts"), "word"
    )
    top_rows = word_counts.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= limit + 1
    )
    entry = F.when(is_word, F.struct("place", "word", F.col("posts").alias("count")))
    return top_rows.groupBy(*_GROUP_COLUMNS).agg(
        F.max(F.when(~is_word, F.col("posts"))).alias("tweet_count"),
        F.max(F.when(~is_word, F.try_divide("score_sum", "scores"))).alias(
            "avg_sentiment_score"
        ),
        encode_word_list(F.sort_array(F.collect_list(entry))).alias("top_words_json"),
    )


def sentiment_totals(daily_df: DataFrame, category: str | None = None) -> DataFrame:
    """Compute the overall post count and mean score per category, or only for ``category``."""
    if category is not None:
        daily_df = daily_df.where(F.col("category_name") == category)
    score_sum = F.sum(F.col("avg_sentiment_score") * F.col("tweet_count"))
    return daily_df.groupBy(F.col("category_name").alias("sentiment")).agg(
        F.sum("tweet_count").alias("total_tweets"),
        F.try_divide(score_sum, F.sum("tweet_count")).alias("average_score"),
    )


def merge_word_lists(df: DataFrame) -> DataFrame:
    """Compute each word's total count and the number of ``top_words_json`` lists it appears in."""
    return (
        df.select(F.inline(decode_word_list(F.col("top_words_json"))))
        .groupBy("word")
        .agg(F.sum("count").alias("total_count"), F.count("*").alias("list_count"))
    )


def malformed_word_lists(df: DataFrame) -> DataFrame:
    """Return rows whose ``top_words_json`` is present but malformed, with a ``reason`` column."""
    malformed_df = df.where(~is_word_list(F.col("top_words_json")))
    return malformed_df.withColumn("reason", F.lit("malformed_word_list"))


def word_frequencies(daily_df: DataFrame) -> DataFrame:
    """Compute each word's total ``frequency`` across the daily word lists."""
    return merge_word_lists(daily_df).select(
        "word", F.col("total_count").alias("frequency")
    )


def word_cloud(frequencies: DataFrame, limit: int = WORDS_IN_CLOUD) -> DataFrame:
    """Rank the top ``limit`` words by frequency, breaking ties alphabetically."""
    sort_order = (F.desc("frequency"), "word")
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("word_rank")
    return (
        frequencies.orderBy(*sort_order).limit(limit).select(rank, "word", "frequency")
    )
