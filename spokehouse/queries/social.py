"""Queries over the social media posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import serving
from spokehouse.analytics import social
from spokehouse.functions.text import normalize_label
from spokehouse.operators import word_counts
from spokehouse.operators.posts import filter_non_blank, explode_top_words
from spokehouse.plans.lake_facts import load_sentiment_facts
from spokehouse.plans.loading import add_dimension_members, seed_categories
from spokehouse.queries import inputs
from spokehouse.session import materialize
from spokehouse.sources.parquet import ParquetSource
from spokehouse.warehouse import Warehouse


def post_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon-based sentiment score and category for each non-blank post."""
    scored = inputs.lexicon(spark, data_dir).score(
        filter_non_blank(inputs.posts(spark, data_dir))
    )
    return scored.select("post_id", "sentiment_score", "sentiment_category")


def post_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each post."""
    return explode_top_words(inputs.posts(spark, data_dir))


def fact_sentiment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one fact row per day and sentiment category, and return the stored rows."""
    warehouse = Warehouse.scratch(spark)
    load_sentiment_facts(warehouse, inputs.analysed_posts(spark, data_dir))
    return serving.sentiment_facts(warehouse).select(
        "datekey",
        "sentiment_id",
        "category_name",
        "tweet_count",
        "avg_sentiment_score",
        "top_words_json",
    )


def _daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    post_counts = word_counts.count_posts_by_word(
        inputs.analysed_posts(spark, data_dir)
    )
    return word_counts.daily_sentiment(post_counts)


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's frequency, summed over the daily top-50 word lists."""
    return word_counts.word_frequencies(_daily_sentiment(spark, data_dir))


def word_cloud_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words from :func:`word_frequency`, ranked by frequency."""
    return word_counts.word_cloud(word_frequency(spark, data_dir))


def sentiment_summary(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Return the post count and mean score per category, optionally filtered to ``category``.

    Blank posts and posts with a null ``collected_at`` are excluded.
    """
    posts = filter_non_blank(inputs.posts(spark, data_dir)).where(
        F.col("collected_at").isNotNull()
    )
    # The totals don't need word lists, so treat each post as its own fact row.
    facts = (
        inputs.lexicon(spark, data_dir)
        .score(posts)
        .select(
            F.col("sentiment_category").alias("category_name"),
            F.lit(1).alias("tweet_count"),
            F.col("sentiment_score").alias("avg_sentiment_score"),
        )
    )
    return word_counts.sentiment_totals(facts, category)


def sentiment_category_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert manual labels into the category dimension and return its rows with post counts."""
    warehouse = Warehouse.scratch(spark)
    raw_counts = (
        ParquetSource(spark, data_dir)
        .read("social_posts")
        .groupBy("hand_label")
        .count()
    )
    label_counts = materialize(
        raw_counts.groupBy(
            normalize_label(F.col("hand_label")).alias("category_name")
        ).agg(F.sum("count").alias("post_count"))
    )
    seed_categories(warehouse)
    add_dimension_members(warehouse, "dim_sentiment_category", label_counts)
    category_dim = warehouse.read("dim_sentiment_category")
    return category_dim.join(label_counts, "category_name", "left").fillna(
        {"post_count": 0}
    )


def brand_mentions_by_posting_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume and sentiment of posts that mention the brand."""
    return social.count_brand_mentions(
        inputs.posts(spark, data_dir), inputs.lexicon(spark, data_dir)
    )


def weekly_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 words by week-over-week increase in post count."""
    return social.find_trending_words(inputs.posts(spark, data_dir))


def product_mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention count, sentiment and units ordered for each product."""
    posts = inputs.posts(spark, data_dir)
    lexicon = inputs.lexicon(spark, data_dir)
    return social.count_product_mentions(
        posts, lexicon, inputs.order_tables(spark, data_dir)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for words that make up at least 0.1% of all occurrences."""
    return social.find_frequent_words(inputs.posts(spark, data_dir))


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the word co-occurrence graph."""
    return social.compute_word_pagerank(inputs.posts(spark, data_dir))
