"""Financial analytics: revenue by company, trends, growth and market share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.text import contains_any
from spokehouse.operators.numbering import number_rows
from spokehouse.operators.routing import HOME_COMPANY
from spokehouse.session import materialize


def get_non_competitor_names(home_company: str = HOME_COMPANY) -> tuple[str, str]:
    """Return the company names to exclude from competitor comparisons."""
    return home_company, "Market Report"


def revenues(financials: DataFrame, exclude: Sequence[str] | None = None) -> DataFrame:
    """Return report date, company and revenue for all companies not in ``exclude``."""
    if exclude:
        financials = financials.where(~F.col("company_name").isin(*exclude))
    return financials.select("report_date", "company_name", "revenue")


def get_company_revenue(financials: DataFrame, company: str) -> DataFrame:
    """Return all reported revenue for ``company``, matched by exact name."""
    company_rows = financials.where(F.col("company_name") == company)
    return company_rows.select("company_name", "report_date", "revenue", "report_type")


def compute_competitor_trend(
    financials: DataFrame, home_company: str = HOME_COMPANY
) -> DataFrame:
    """Return each competitor's revenue rows, numbered in ``point_no`` by date, then revenue."""
    points = revenues(financials, get_non_competitor_names(home_company))
    numbered = number_rows(
        points, "point_no", ["report_date", "revenue"], ["company_name"]
    )
    return numbered.select(
        "company_name", F.col("point_no").cast("int"), "report_date", "revenue"
    ).orderBy("company_name", "point_no")


def get_company_options(financials: DataFrame) -> DataFrame:
    """Return the distinct companies, with ``option_no`` as the row number ordered by name."""
    options = number_rows(
        financials.select("company_name").distinct(), "option_no", ["company_name"]
    )
    return options.select(F.col("option_no").cast("int"), "company_name")


def get_selected_revenues(
    financials: DataFrame, companies: Sequence[str] | None = None
) -> DataFrame:
    """Return revenue for ``companies``, defaulting to those with "competitor" in the name."""
    name = F.col("company_name")
    is_selected = (
        contains_any(name, ["competitor"])
        if companies is None
        else name.isin([*companies])
    )
    options = get_company_options(financials).where(is_selected)
    return financials.join(options, "company_name").select(
        "option_no", "company_name", "report_date", "revenue"
    )


def compute_growth_and_share(latest: DataFrame) -> DataFrame:
    """Compute YoY growth, profit margin and market share. Expects one row per company and year."""
    financials = materialize(
        latest.select("company_name", "report_year", "revenue", "net_profit")
    )
    # A window partitioned by year would put a whole year in one task, so broadcast the yearly
    # totals instead. Years have four digits, which bounds the broadcast size.
    market_totals = financials.groupBy("report_year").agg(
        F.sum(F.col("revenue").cast("decimal(38,0)")).cast("double").alias("market")
    )
    prior_year = (
        Window.partitionBy("company_name").orderBy("report_year").rangeBetween(-1, -1)
    )
    prior_revenue = F.max("revenue").over(prior_year)
    return financials.join(F.broadcast(market_totals), "report_year").select(
        *financials.columns,
        F.try_divide(F.col("revenue") - prior_revenue, prior_revenue).alias("growth"),
        F.try_divide("net_profit", "revenue").alias("margin"),
        F.try_divide("revenue", "market").alias("market_share"),
    )
