"""Tests for serving queries against a small persisted star schema."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokehouse import Warehouse, serving
from spokehouse.plans import lake_facts, sales_star
from spokehouse.queries import inputs, sensors_sql, social_sql
from spokehouse.schemas import REPORT_SUMMARY, STAGED_CSV
from spokehouse.session import run_concurrently
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
)

# A synthetic name that would cause SQL injection if interpolated into a query.
SQL_INJECTION_PAYLOAD = "x') OR 1=1 --"


@pytest.fixture(scope="module")
def star(spark, data_dir):
    warehouse = Warehouse.scratch(spark)
    read_table = inputs.order_tables(spark, data_dir)
    names = [
        "Competitor X",
        "Competitor X",
        "Competitor XL",
        "Market Report",
        "Velmarra",
        SQL_INJECTION_PAYLOAD,
    ]
    report_rows = [
        ("f", name, 2030 - i, "Annual", i, None) for i, name in enumerate(names)
    ]
    summary = spark.createDataFrame(report_rows, STAGED_CSV[REPORT_SUMMARY])
    run_concurrently(
        spark,
        lambda: sales_star.load_dimensions(
            warehouse, read_table, "dim_product", "dim_date"
        ),
        lambda: sales_star.load_sales_facts(warehouse, read_table),
        lambda: lake_facts.load_readings(warehouse, inputs.readings(spark, data_dir)),
        lambda: lake_facts.load_sentiment_facts(
            warehouse, inputs.analysed_posts(spark, data_dir)
        ),
        lambda: lake_facts.load_financial_facts(warehouse, summary),
    )
    return warehouse


def test_sales_are_sorted_descending_with_nulls_first(star):
    totals = [total for _, total in collect_rows(serving.sales_by_product(star))]
    non_null_totals = [total for total in totals if total is not None]
    assert totals[0] is None
    assert totals[-len(non_null_totals) :] == sorted(non_null_totals, reverse=True)


def test_year_zero_returns_all_years_and_year_without_sales_is_empty(star):
    assert_rows_equal(
        serving.sales_by_product(star, 0), collect_rows(serving.sales_by_product(star))
    )
    assert_rows_equal(serving.sales_by_product(star, 1999), [])


def test_sales_year_filter_prunes_partitions(star):
    plan = get_executed_plan(serving.sales_by_product(star, 2012))
    assert "PartitionFilters: [isnotnull(order_year" in plan


def test_climate_queries_match_reference_sql(star, duck):
    assert_matches_sql(
        serving.latest_temperatures(star), duck, sensors_sql.LATEST_TEMPERATURES
    )
    new_year = date(2023, 1, 1)
    climate = serving.zone_climate(star, "A1", new_year)
    assert_matches_sql(climate, duck, sensors_sql.NEW_YEAR_CLIMATE_OF_A1)
    assert_rows_equal(serving.zone_climate(star, SQL_INJECTION_PAYLOAD, new_year), [])


def test_sentiment_queries_match_reference_sql(star, duck):
    assert_matches_sql(
        serving.word_frequencies(star), duck, social_sql.WORD_FREQUENCIES
    )
    assert_matches_sql(serving.word_cloud(star), duck, social_sql.WORD_CLOUD)
    assert_matches_sql(
        serving.sentiment_totals(star), duck, social_sql.SENTIMENT_TOTALS
    )
    negative_sql = f"FROM ({social_sql.SENTIMENT_TOTALS}) WHERE sentiment = 'Negative'"
    assert_matches_sql(serving.sentiment_totals(star, "Negative"), duck, negative_sql)


def test_revenues_exclude_companies_by_exact_name(star):
    included_df = serving.revenues(
        star, ["Competitor X", "velmarra", SQL_INJECTION_PAYLOAD]
    ).select("company_name")
    assert_rows_equal(
        included_df, [("Competitor XL",), ("Market Report",), ("Velmarra",)]
    )
    assert serving.revenues(star, []).count() == 6


def test_selected_companies_keep_their_position_in_full_list(star):
    names = [
        "Competitor X",
        "Competitor XL",
        "Market Report",
        "Velmarra",
        SQL_INJECTION_PAYLOAD,
    ]
    assert collect_rows(serving.company_choices(star)) == list(enumerate(names, 1))
    selected_df = serving.selected_revenues(star, ["Velmarra", "Unknown"])
    assert_rows_equal(
        selected_df, [(4, "Velmarra", date(2026, 1, 1), Decimal("4.0000"))]
    )
    assert_rows_equal(serving.selected_revenues(star, []), [])


def test_competitor_trend_excludes_own_company_and_market_reports(star):
    trend = serving.competitor_trend(star)
    points = trend.select("company_name", "point_no", F.year("report_date"))
    assert collect_rows(points) == [
        ("Competitor X", 1, 2029),
        ("Competitor X", 2, 2030),
        ("Competitor XL", 1, 2028),
        (SQL_INJECTION_PAYLOAD, 1, 2025),
    ]


def test_query_parameters_are_bound_as_literals(star):
    assert serving.company_figures(star, SQL_INJECTION_PAYLOAD).count() == 1
    query = "SELECT company_id FROM dim_company WHERE company_name = :name"
    assert_rows_equal(serving.sql(star, query, {"name": SQL_INJECTION_PAYLOAD}), [(5,)])
