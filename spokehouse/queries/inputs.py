"""Input readers shared by the queries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.lexicon import Lexicon
from spokehouse.operators.posts import analyse_posts
from spokehouse.operators.routing import route_files
from spokehouse.operators.sales import ReadTable
from spokehouse.sources.parquet import ParquetSource

# Default processing date for posts read from files.
RUN_DATE = datetime.date(2025, 6, 30)


def order_tables(spark: SparkSession, data_dir: str) -> ReadTable:
    """Return a function that reads order database tables by name."""
    return ParquetSource(spark, data_dir).read


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sensor readings."""
    return ParquetSource(spark, data_dir).read("sensor_readings")


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collected social media posts."""
    return ParquetSource(spark, data_dir).read_spread("social_posts")


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the sentiment lexicon used to score posts."""
    return Lexicon(ParquetSource(spark, data_dir).read("sentiment_lexicon"))


def analysed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank posts with sentiment and top words, dated by ``collected_at``."""
    return analyse_posts(
        posts(spark, data_dir), lexicon(spark, data_dir), F.col("collected_at")
    )


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of dropped files."""
    return ParquetSource(spark, data_dir).read("landing_files")


def routed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of dropped files and add each file's type, domain and layout."""
    return route_files(ParquetSource(spark, data_dir).read_spread("landing_files"))
