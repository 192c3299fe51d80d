"""Serving queries over the stored star schema. Every function returns a lazy DataFrame.

Parameters are bound as literals in the query plan, never interpolated into SQL text.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.analytics import finance
from spokehouse.operators import readings, word_counts
from spokehouse.operators.integrity import union_all
from spokehouse.operators.routing import HOME_COMPANY
from spokehouse.schemas import FINANCIAL, SENTIMENT, STAR_TABLES, TEMPERATURE, LakeFact
from spokehouse.warehouse import Warehouse


def sql(
    warehouse: Warehouse, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL against the star schema, binding ``:name`` placeholders from ``parameters``."""
    for table_name in STAR_TABLES:
        warehouse.read(table_name).createOrReplaceTempView(table_name)
    return warehouse.spark.sql(query, args=dict(parameters or {}))


def sales_by_product(warehouse: Warehouse, year: int | None = None) -> DataFrame:
    """Return total sales per product name, descending. A ``year`` of None or 0 means all years."""
    sales_df = warehouse.read("fact_sales")
    dates_df = warehouse.read("dim_date")
    if year:
        sales_df = sales_df.where(F.col("order_year") == year)
        dates_df = dates_df.where(F.col("year") == year)
    # Pre-aggregate by product so that best sellers don't skew the product join.
    product_sales_df = (
        sales_df.join(_calendar_keys(dates_df), "datekey")
        .groupBy("productid")
        .agg(F.sum("totalpenjualan").alias("total_sales"))
    )
    return (
        product_sales_df.join(warehouse.read("dim_product"), "productid")
        .groupBy(F.col("name").alias("product_category"))
        .agg(F.sum("total_sales").alias("total_sales"))
        .orderBy(F.desc_nulls_first("total_sales"), "product_category")
    )


def _calendar_keys(dates_df: DataFrame) -> DataFrame:
    """Broadcast the date lookup, which has under four million rows even for years 1 to 9999."""
    return F.broadcast(dates_df.select("datekey", "fulldate"))


def _join_fact_dimensions(warehouse: Warehouse, fact: LakeFact) -> DataFrame:
    return (
        warehouse.read(fact.table)
        .join(_calendar_keys(warehouse.read("dim_date")), "datekey")
        .join(warehouse.read(fact.dimension), STAR_TABLES[fact.dimension].key)
        .withColumnRenamed("fulldate", fact.day)
    )


def climate_facts(warehouse: Warehouse) -> DataFrame:
    """Return the temperature facts with ``measurement_date`` and ``zone_name``."""
    return _join_fact_dimensions(warehouse, TEMPERATURE)


def sentiment_facts(warehouse: Warehouse) -> DataFrame:
    """Return the sentiment facts with ``date_processed`` and ``category_name``."""
    return _join_fact_dimensions(warehouse, SENTIMENT)


def financial_facts(warehouse: Warehouse) -> DataFrame:
    """Return the financial facts with ``report_date`` and ``company_name``."""
    return _join_fact_dimensions(warehouse, FINANCIAL)


def temperature_history(warehouse: Warehouse) -> DataFrame:
    """Return the full history of daily mean temperatures by zone."""
    return climate_facts(warehouse).select(
        "measurement_date", "zone_name", "avg_temperature_c"
    )


def latest_temperatures(warehouse: Warehouse) -> DataFrame:
    """Return the latest daily mean temperature for each zone."""
    return readings.latest_temperatures(climate_facts(warehouse))


def zone_climate(warehouse: Warehouse, zone_name: str, day: datetime.date) -> DataFrame:
    """Return the mean temperature and humidity for the given zone and day."""
    return readings.get_zone_climate(climate_facts(warehouse), zone_name, day)


def word_frequencies(warehouse: Warehouse) -> DataFrame:
    """Return each word's total frequency across the stored daily word lists."""
    return word_counts.word_frequencies(warehouse.read("fact_social_media_sentiment"))


def word_cloud(warehouse: Warehouse) -> DataFrame:
    """Return the top 100 words, ranked by frequency."""
    return word_counts.word_cloud(word_frequencies(warehouse))


def sentiment_totals(warehouse: Warehouse, category: str | None = None) -> DataFrame:
    """Return the post count and mean score per category, optionally filtered to ``category``."""
    return word_counts.sentiment_totals(sentiment_facts(warehouse), category)


def revenues(warehouse: Warehouse, exclude: Sequence[str] | None = None) -> DataFrame:
    """Return reported revenue for all companies except those in ``exclude``."""
    return finance.revenues(financial_facts(warehouse), exclude)


def competitor_trend(
    warehouse: Warehouse, home_company: str = HOME_COMPANY
) -> DataFrame:
    """Return each competitor's revenue time series, with points numbered chronologically."""
    return finance.compute_competitor_trend(financial_facts(warehouse), home_company)


def company_choices(warehouse: Warehouse) -> DataFrame:
    """Return the companies with financial data, numbered and sorted by name."""
    return finance.get_company_options(financial_facts(warehouse)).orderBy("option_no")


def selected_revenues(
    warehouse: Warehouse, companies: Sequence[str] | None = None
) -> DataFrame:
    """Return revenue for the selected companies, defaulting to those named as competitors."""
    return finance.get_selected_revenues(financial_facts(warehouse), companies)


def company_figures(warehouse: Warehouse, company: str) -> DataFrame:
    """Return all reported revenue for one company."""
    return finance.get_company_revenue(financial_facts(warehouse), company)


def chart_data(warehouse: Warehouse, home_company: str = HOME_COMPANY) -> DataFrame:
    """Union the data points for the revenue trend, zone temperature and word cloud charts."""

    def to_chart_points(
        chart: str,
        df: DataFrame,
        label_col: str,
        date_col: str | Column,
        value_col: str,
    ) -> DataFrame:
        points_df = df.select(
            F.lit(chart), label_col, date_col, F.col(value_col).cast("double")
        )
        return points_df.toDF("chart", "label", "chart_date", "chart_value")

    competitors_df = revenues(warehouse, finance.get_non_competitor_names(home_company))
    zones_df = latest_temperatures(warehouse)
    null_date = F.lit(None).cast("date")
    return union_all(
        [
            to_chart_points(
                "revenue_trend",
                competitors_df,
                "company_name",
                "report_date",
                "revenue",
            ),
            to_chart_points(
                "zone_temperature",
                zones_df,
                "zone_name",
                "measurement_date",
                "avg_temperature_c",
            ),
            to_chart_points(
                "word_cloud", word_cloud(warehouse), "word", null_date, "frequency"
            ),
        ]
    )
