"""Test queries over landing files against a pure Python reference implementation."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from spokehouse.queries import files, files_sql, finance, jobs, sales_sql
from tests.brute_force import top_counts
from tests.helpers import assert_rows_equal, collect_rows, read_source_rows

RUN_DATE = date(2025, 6, 30)


def as_decimal(amount):
    return None if amount is None else Decimal(f"{amount}.0000")


def as_float(amount):
    return None if amount is None else float(amount)


def test_posts_are_read_from_text_and_csv_files(spark, data_dir, lake):
    assert_rows_equal(files.post_files_scan(spark, data_dir), lake.posts)


def test_every_post_is_staged_with_sentiment_and_words(spark, data_dir, lake):
    expected = [
        (
            text,
            score,
            category,
            repr(top_words),
            RUN_DATE,
            "aggregated_from_multiple_files",
        )
        for text, score, category, top_words in lake.analysed_posts()
    ]
    assert_rows_equal(files.post_files_analysis(spark, data_dir), expected)


def test_audit_covers_every_file(spark, data_dir, lake):
    assert_rows_equal(files.lake_analysis(spark, data_dir), lake.accounts)


def test_rejects_are_counted_by_reason(spark, data_dir, duck, lake):
    reject_counts = Counter()
    for reject_table, _, count in collect_rows(
        files.lake_reject_reasons(spark, data_dir)
    ):
        reject_counts[reject_table] += count
    rejected_files = Counter(
        domain for _, domain, status, _ in lake.accounts if status == "rejected"
    )
    valid_readings = sum(
        count for _, domain, _, count in lake.accounts if domain == "sensors"
    )
    assert reject_counts.pop("report_records") > 0
    assert reject_counts == {
        "sensor_files": rejected_files["sensors"],
        "post_files": rejected_files["social"],
        "report_files": rejected_files["financial"],
        "sensor_lines": len(duck.sql(files_sql.SENSOR_LINES).fetchall())
        - valid_readings,
    }


def test_document_extraction_returns_text_or_error(spark, data_dir, lake):
    texts = finance.document_text_extract(spark, data_dir)
    assert_rows_equal(texts.drop("error"), lake.documents)
    assert all(
        readable == (error is None) for _, readable, _, error in collect_rows(texts)
    )


def test_pdf_extraction_returns_text_and_reports_truncated_files(spark, data_dir):
    contents = {
        row["path"]: row["content"]
        for row in read_source_rows(data_dir, "landing_files")
    }
    texts = collect_rows(finance.pdf_text_extract(spark, data_dir))
    assert {readable for _, readable, _, _ in texts} == {True, False}
    for path, readable, text, error in texts:
        assert readable == contents[path].endswith(b"%%EOF\n") == (error is None)
        assert (text or "").count("IDR") == (
            contents[path].count(b"IDR") if readable else 0
        )


def test_parses_complete_statement_records(spark, data_dir, lake):
    assert_rows_equal(finance.statement_records(spark, data_dir), lake.statements)


def test_parses_one_record_per_narrative(spark, data_dir, lake):
    assert_rows_equal(finance.narrative_records(spark, data_dir), lake.narratives)


def test_statements_and_narratives_are_staged_together(spark, data_dir, lake):
    expected = [
        (path.rpartition("/")[2], company, year, "Annual", revenue, profit)
        for path, _, company, year, revenue, profit in lake.records
    ]
    assert_rows_equal(finance.financial_report_summary(spark, data_dir), expected)


def test_financial_facts_keep_duplicates_and_assign_company_keys_by_name(
    spark, data_dir, lake
):
    names = sorted({company for company, *_ in lake.figures()})
    expected = [
        (
            year * 10000 + 101,
            names.index(name) + 1,
            name,
            as_decimal(revenue),
            as_decimal(profit),
            "Annual",
        )
        for name, year, revenue, profit in lake.figures()
    ]
    assert_rows_equal(finance.fact_financial_load(spark, data_dir), expected)


@pytest.fixture
def revenues(lake):
    return sorted(
        (name, date(year, 1, 1), as_decimal(revenue))
        for name, year, revenue, _ in lake.figures()
    )


def test_financial_summary_includes_all_revenues(spark, data_dir, revenues):
    expected = [(day, name, revenue) for name, day, revenue in revenues]
    assert_rows_equal(finance.financial_summary(spark, data_dir), expected)


def test_competitor_trend_rows_are_numbered_and_sorted(spark, data_dir, revenues):
    row_numbers, expected = Counter(), []
    for name, day, revenue in revenues:
        row_numbers[name] += 1
        if name != "Velmarra":
            expected.append((name, row_numbers[name], day, revenue))
    assert collect_rows(finance.competitor_revenue_trend(spark, data_dir)) == expected


def test_competitors_are_selected_by_default(spark, data_dir, revenues):
    names = sorted({name for name, *_ in revenues})
    expected = [
        (names.index(row[0]) + 1, *row) for row in revenues if row[0] != "Velmarra"
    ]
    assert_rows_equal(finance.selected_company_revenue(spark, data_dir), expected)


def test_company_filter_uses_exact_match(spark, data_dir, revenues):
    expected = [(*row, "Annual") for row in revenues if row[0] == "Competitor X"]
    assert expected
    assert_rows_equal(finance.company_financials(spark, data_dir), expected)


def test_growth_and_share_use_latest_figures(spark, data_dir, lake):
    latest = {row[:2]: row[2:4] for row in lake.newest_figures()}
    expected = []
    for (company, year), (revenue, profit) in latest.items():
        prior_revenue = latest.get((company, year - 1), (0,))[0]
        market_revenue = sum(
            figures[0] for key, figures in latest.items() if key[1] == year
        )
        growth = (revenue - prior_revenue) / prior_revenue if prior_revenue else None
        margin = profit / revenue if revenue and profit is not None else None
        share = revenue / market_revenue if market_revenue else None
        expected.append((company, year, revenue, profit, growth, margin, share))
    assert_rows_equal(finance.company_growth_and_share(spark, data_dir), expected)


def test_facts_round_trip_through_staged_csv(spark, data_dir, lake):
    expected = [
        *(
            ("fact_warehouse_temperature", int(f"{day:%Y%m%d}"), zone, *means, None)
            for day, zone, *means in lake.climate()
        ),
        *(
            (
                "fact_social_media_sentiment",
                20250630,
                category,
                float(post_count),
                score,
                repr(top_words),
            )
            for category, post_count, score, top_words in lake.sentiment()
        ),
        *(
            (
                "fact_financial",
                year * 10000 + 101,
                name,
                float(revenue),
                as_float(profit),
                None,
            )
            for name, year, revenue, profit in lake.figures()
        ),
    ]
    assert_rows_equal(jobs.staged_summaries_load(spark, data_dir), expected)


def test_lake_refresh_returns_three_chart_datasets(spark, data_dir, lake, revenues):
    latest_by_zone, word_counts = {}, Counter()
    for day, zone, temperature, _ in sorted(lake.climate(), key=lambda row: row[0]):
        prior_temperature = latest_by_zone.get(zone, (None, None))[1]
        latest_by_zone[zone] = (
            day,
            prior_temperature if temperature is None else temperature,
        )
    for *_, top_words in lake.sentiment():
        word_counts += dict(top_words)
    expected = [
        *(
            ("revenue_trend", name, day, float(revenue))
            for name, day, revenue in revenues
            if name != "Velmarra"
        ),
        *(
            ("zone_temperature", zone, *latest)
            for zone, latest in latest_by_zone.items()
        ),
        *(
            ("word_cloud", word, None, float(count))
            for word, count in top_counts(word_counts, 100)
        ),
    ]
    assert_rows_equal(jobs.lake_refresh(spark, data_dir), expected)


def test_full_rebuild_populates_all_tables(spark, data_dir, duck, lake):
    def count_rows(sql, condition="true"):
        return duck.sql(f"SELECT count(*) FROM ({sql}) WHERE {condition}").fetchall()[
            0
        ][0]

    climate = lake.climate()
    figures = lake.figures()
    sentiment = list(lake.sentiment())
    sales = duck.sql(
        f"SELECT count(*), sum(totalpenjualan) FROM ({sales_sql.LINE_FACTS})"
    )
    temperature_sum = sum(
        Decimal(f"{row[2]:.4f}") for row in climate if row[2] is not None
    )
    expected = [
        ("dim_date", (date(2031, 1, 1) - date(1987, 1, 1)).days + 1, None),
        ("dim_product", count_rows(sales_sql.PRODUCTS), None),
        ("dim_customer", count_rows(sales_sql.CUSTOMERS), None),
        (
            "dim_store",
            count_rows(sales_sql.STORES_AND_VENDORS, "dim_table = 'dim_store'"),
            None,
        ),
        (
            "dim_vendor",
            count_rows(sales_sql.STORES_AND_VENDORS, "dim_table = 'dim_vendor'"),
            None,
        ),
        ("dim_employee", count_rows(sales_sql.EMPLOYEES), None),
        ("dim_warehouse_zone", len({row[1] for row in climate}), None),
        ("dim_sentiment_category", 3, None),
        ("dim_company", len({row[0] for row in figures}), None),
        ("fact_sales", *sales.fetchall()[0]),
        ("fact_warehouse_temperature", len(climate), temperature_sum),
        ("fact_social_media_sentiment", len(sentiment), as_decimal(len(lake.posts))),
        ("fact_financial", len(figures), as_decimal(sum(row[2] for row in figures))),
    ]
    assert_rows_equal(jobs.full_warehouse_rebuild(spark, data_dir), expected)


def test_key_audit_reports_only_source_sales_orphans_after_rebuild(
    spark, data_dir, duck
):
    expected = duck.sql(f"""
        SELECT 'unknown', 'fact_sales', key_column, key_value::TEXT, fact_rows
        FROM ({sales_sql.ORPHAN_KEYS}) WHERE key_column <> 'datekey'""")
    assert_rows_equal(jobs.warehouse_key_audit(spark, data_dir), expected.fetchall())
