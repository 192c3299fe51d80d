"""Parsing and sentiment analysis of social posts."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.text import has_text, lines
from spokehouse.functions.words import encode_word_list, top_words
from spokehouse.operators.lexicon import Lexicon
from spokehouse.sources import delimited
from spokehouse.sources.documents import decode_files

# Placeholder file name for staged posts.
MULTI_FILE_SOURCE = "aggregated_from_multiple_files"


def scan_post_files(routed_files_df: DataFrame) -> DataFrame:
    """Return one row per non-blank post: a text file line or a CSV ``tweet_text`` field.

    An unreadable file produces a single row with the reason in ``error``.
    """
    decoded_df = decode_files(
        routed_files_df.where(F.col("domain") == "social"), plain=["txt", "csv"]
    )
    text = F.col("text")
    records = F.col("records")
    is_csv = F.col("extension") == "csv"
    csv_records = F.when(is_csv, delimited.records(text, multiline=True))
    files_df = decoded_df.withColumn("records", csv_records).select(
        "path",
        "extension",
        "error",
        delimited.header_positions(records, ["tweet_text"])[0].alias("position"),
        F.when(is_csv, delimited.data_records(records))
        .otherwise(lines(text))
        .alias("records"),
    )
    csv_field = delimited.cell_at(delimited.cells(F.col("record")), F.col("position"))
    post_text = F.when(is_csv, csv_field).otherwise(F.col("record")).alias("tweet_text")
    posts_df = delimited.explode_records(files_df).select("path", post_text, "error")
    return posts_df.where(has_text(F.col("tweet_text")) | F.col("error").isNotNull())


def filter_non_blank(posts_df: DataFrame) -> DataFrame:
    """Return the posts whose text contains non-whitespace characters."""
    return posts_df.where(has_text(F.col("tweet_text")))


def analyse_posts(
    posts_df: DataFrame, lexicon: Lexicon, processed_at: Column
) -> DataFrame:
    """Add sentiment columns, ``top_words`` and ``date_processed`` to the non-blank posts."""
    return lexicon.score(filter_non_blank(posts_df)).withColumns(
        {
            "top_words": top_words(F.col("tweet_text")),
            "date_processed": F.to_date(processed_at),
        }
    )


def build_post_summary(
    posts_df: DataFrame, lexicon: Lexicon, run_date: datetime.date
) -> DataFrame:
    """Analyse a run's posts and flatten the results into the staging schema."""
    return analyse_posts(posts_df, lexicon, F.lit(run_date)).select(
        "tweet_text",
        "sentiment_score",
        "sentiment_category",
        encode_word_list(F.col("top_words")).alias("top_words_json"),
        "date_processed",
        F.lit(MULTI_FILE_SOURCE).alias("original_filename"),
    )


def explode_top_words(posts_df: DataFrame) -> DataFrame:
    """Return one row for each of a post's top words, with its rank and count."""
    entries = F.posexplode(top_words(F.col("tweet_text"))).alias("at", "entry")
    return posts_df.select("post_id", entries).select(
        "post_id",
        (F.col("at") + 1).alias("word_rank"),
        "entry.word",
        F.col("entry.count").alias("word_count"),
    )
