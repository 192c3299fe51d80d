"""Load the temperature, sentiment and financial fact tables.

Each load inserts new dimension members and dates before overwriting its facts, so existing
dimension keys are stable and reruns create no duplicates. Sentiment facts are overwritten by date,
so runs on successive dates build a time series.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.dates import date_key
from spokehouse.functions.text import normalize_label
from spokehouse.functions.words import decode_word_list
from spokehouse.operators.readings import daily_climate, rejected_readings
from spokehouse.operators.reports import to_financial_figures
from spokehouse.operators.word_counts import (
    daily_sentiment,
    malformed_word_lists,
    merge_word_lists,
    count_posts_by_word,
)
from spokehouse.plans.loading import (
    add_dimension_members,
    extend_calendar,
    replace_days,
    replace_facts,
    seed_categories,
)
from spokehouse.schemas import (
    FINANCIAL,
    POST_SUMMARY,
    REPORT_SUMMARY,
    SENSOR_SUMMARY,
    SENTIMENT,
    STAR_TABLES,
    TEMPERATURE,
    LakeFact,
)
from spokehouse.session import materialize, run_concurrently, stored
from spokehouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_temperature_facts(warehouse: Warehouse, climate: DataFrame) -> None:
    """Load daily means per zone into ``fact_warehouse_temperature``."""
    _load_fact(warehouse, TEMPERATURE, materialize(climate))


def load_readings(warehouse: Warehouse, readings: DataFrame) -> None:
    """Aggregate valid readings into temperature facts and quarantine invalid readings."""
    run_concurrently(
        warehouse.spark,
        lambda: _write_fact(
            warehouse, TEMPERATURE, materialize(daily_climate(readings))
        ),
        lambda: warehouse.rejects("sensor_readings").replace(
            rejected_readings(readings)
        ),
    )


def load_sentiment_facts(warehouse: Warehouse, analysed_posts: DataFrame) -> None:
    """Aggregate analysed posts by day and category into ``fact_social_media_sentiment``."""
    posts = analysed_posts.withColumnRenamed("sentiment_category", "category_name")
    daily_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: materialize(daily_sentiment(count_posts_by_word(analysed_posts))),
        lambda: _write_rejects(warehouse, SENTIMENT, posts),
        lambda: seed_categories(warehouse),
    )
    _write_fact(warehouse, SENTIMENT, daily_df)


def load_financial_facts(warehouse: Warehouse, summary: DataFrame) -> None:
    """Load the report summary into ``fact_financial``, dated 1 January of each report year."""
    _load_fact(warehouse, FINANCIAL, materialize(to_financial_figures(summary)))


def _load_fact(warehouse: Warehouse, fact: LakeFact, df: DataFrame) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: _write_fact(warehouse, fact, df),
        lambda: _write_rejects(warehouse, fact, df),
    )


def _write_fact(warehouse: Warehouse, fact: LakeFact, df: DataFrame) -> None:
    """Insert new dimension members and dates, then look up surrogate keys and write the facts."""
    surrogate_key = STAR_TABLES[fact.dimension].key
    natural_key = STAR_TABLES[fact.dimension].member
    valid_df = df.dropna(subset=[fact.day, natural_key])
    run_concurrently(
        warehouse.spark,
        lambda: add_dimension_members(warehouse, fact.dimension, valid_df),
        lambda: extend_calendar(warehouse, valid_df, fact.day),
    )
    fact_df = valid_df.join(
        warehouse.read(fact.dimension).select(surrogate_key, natural_key), natural_key
    )
    write_fn = replace_days if fact == SENTIMENT else replace_facts
    write_fn(
        warehouse, fact.table, fact_df.withColumn("datekey", date_key(F.col(fact.day)))
    )


def _write_rejects(warehouse: Warehouse, fact: LakeFact, df: DataFrame) -> None:
    """Write rows with a null date or natural key to the fact's rejects table."""
    natural_key = STAR_TABLES[fact.dimension].member
    reason = F.when(F.isnull(fact.day), "no_date").when(
        F.isnull(natural_key), f"no_{natural_key}"
    )
    warehouse.rejects(fact.table).replace(
        df.withColumn("reason", reason).dropna(subset="reason")
    )


def load_staged_summaries(warehouse: Warehouse) -> None:
    """Load the three fact tables from the staged CSV files, skipping missing summaries."""

    def load_sensor_summary(staged_df: DataFrame) -> None:
        column_mapping = {"date": "measurement_date", "zone_id": "zone_name"}
        load_temperature_facts(warehouse, staged_df.withColumnsRenamed(column_mapping))

    def load_post_summary(staged_df: DataFrame) -> None:
        # Materialize the posts: three steps read them, and multiline CSV is slow to parse.
        staged_df = stored(staged_df, "staged-posts")
        analysed_posts = staged_df.withColumns(
            {
                "sentiment_category": normalize_label(F.col("sentiment_category")),
                "top_words": decode_word_list(F.col("top_words_json")),
            }
        )
        run_concurrently(
            warehouse.spark,
            lambda: load_sentiment_facts(warehouse, analysed_posts),
            lambda: warehouse.rejects("word_lists").replace(
                malformed_word_lists(staged_df)
            ),
        )

    loaders = {
        SENSOR_SUMMARY: load_sensor_summary,
        POST_SUMMARY: load_post_summary,
        REPORT_SUMMARY: partial(load_financial_facts, warehouse),
    }

    def load_summary(name: str) -> None:
        if warehouse.staged_csv(name).exists():
            loaders[name](warehouse.staged_csv(name).read())
        else:
            log.warning("Nothing is staged as %s; its facts stay as they are", name)

    run_concurrently(
        warehouse.spark, *(partial(load_summary, name) for name in loaders)
    )


def count_staged_words(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Aggregate staged posts' word lists into counts per word and quarantine malformed lists."""
    warehouse.rejects("word_lists").replace(malformed_word_lists(staged_df))
    return merge_word_lists(staged_df)
