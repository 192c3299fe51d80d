"""Streaming sentiment analysis of social media posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.dates import date_key
from spokehouse.operators.lexicon import Lexicon
from spokehouse.operators.posts import analyse_posts, filter_non_blank
from spokehouse.operators.word_counts import (
    merge_word_counts,
    daily_sentiment,
    count_posts_by_word,
)
from spokehouse.plans.loading import upsert
from spokehouse.session import run_concurrently
from spokehouse.sources.tables import Table
from spokehouse.streaming.batches import start_stream
from spokehouse.warehouse import Warehouse

_WORD_COUNTS_SCHEMA = """
    date_processed date, category_name string, word string, posts bigint, scores bigint,
    score_sum double, datekey int"""

_DAILY_SENTIMENT_SCHEMA = """
    date_processed date, category_name string, tweet_count bigint, avg_sentiment_score double,
    top_words_json string, datekey int"""


def sentiment_days(warehouse: Warehouse) -> Table:
    """Return the table of post counts, mean scores and top words per day and category."""
    return warehouse.running(
        "sentiment_days", _DAILY_SENTIMENT_SCHEMA, partition_by=["datekey"]
    )


def stream_sentiment(
    warehouse: Warehouse,
    posts: DataFrame,
    lexicon: Lexicon,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming posts and incrementally update :func:`sentiment_days`.

    Counts are persisted for all words, so a word that enters a day's top words in a later batch
    still has its full count. Each batch reads and overwrites only the affected date partitions.
    """
    word_counts_table = warehouse.running(
        "word_tallies", _WORD_COUNTS_SCHEMA, partition_by=["datekey"]
    )

    def update_daily_sentiment(batch_df: DataFrame, batch: str) -> None:
        updates_df = count_posts_by_word(
            analyse_posts(batch_df, lexicon, F.col("collected_at"))
        )
        upsert(word_counts_table, _with_datekey(updates_df), _merge_daily_counts, batch)
        sentiment_df = daily_sentiment(word_counts_table.read_batch(batch))
        sentiment_days(warehouse).patch(_with_datekey(sentiment_df), batch)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        missing_date_df = filter_non_blank(batch_df).where(
            F.col("collected_at").isNull()
        )
        rejects_df = missing_date_df.withColumn("reason", F.lit("no_date"))
        run_concurrently(
            warehouse.spark,
            lambda: update_daily_sentiment(batch_df, batch),
            lambda: warehouse.rejects("streamed_posts").append_small(rejects_df, batch),
        )

    return start_stream(warehouse, "sentiment", posts, process_batch, interval)


def _merge_daily_counts(rows: DataFrame) -> DataFrame:
    return _with_datekey(merge_word_counts(rows))


def _with_datekey(rows: DataFrame) -> DataFrame:
    return rows.withColumn("datekey", date_key(F.col("date_processed")))
