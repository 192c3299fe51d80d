"""Tests for load job idempotency, failure handling and rejected rows."""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from spokehouse import Warehouse
from spokehouse.analytics.overview import control_totals, key_violations
from spokehouse.operators.sales import override_tables
from spokehouse.plans import deliveries, lake_facts, loading, sales_star
from spokehouse.plans.phases import PhaseFailed
from spokehouse.plans.raw_zone import land_files
from spokehouse.plans.refresh import rebuild_warehouse, refresh_lake
from spokehouse.plans.setup import reset_warehouse
from spokehouse.queries import inputs, jobs, sales_sql, sensors_sql
from spokehouse.schemas import POST_SUMMARY, STAGED_CSV, STAR_TABLES
from spokehouse.sources.parquet import ParquetSource
from tests.helpers import assert_matches_sql, assert_rows_equal, collect_rows

RUN_DATE = date(2025, 6, 30)
DIMENSIONS = [name for name in STAR_TABLES if name.startswith("dim_")]


class FailingPersonSource(ParquetSource):
    def extract(self, name):
        if name == "raw_person":
            raise ConnectionError("the line went dead")
        return super().extract(name)


def test_insert_if_absent_preserves_existing_rows_and_deduplicates_new_keys(
    spark, warehouse
):
    table = warehouse.table("dim_store")
    for batch in (
        [(1, None)],
        [(1, "a"), (2, None), (2, "z"), (2, "b"), (2, "b")],
        [(2, "a")],
    ):
        loading.insert_if_absent(
            table, spark.createDataFrame(batch, table.schema), "storeid"
        )
    assert_rows_equal(table.read(), [(1, None), (2, "b")])


def test_new_dimension_members_get_sequential_ids_and_load_timestamp(spark, warehouse):
    for names in (["m", "M", "m", None], ["z", "m", "a"], ["a"]):
        members_df = spark.createDataFrame(zip(names), "company_name string")
        loading.add_dimension_members(warehouse, "dim_company", members_df)
    companies_df = warehouse.read("dim_company")
    assert_rows_equal(
        companies_df.select("company_id", "company_name"), enumerate("Mmaz", 1)
    )
    assert companies_df.where("modified_date IS NULL OR industry IS NOT NULL").isEmpty()


def test_extend_calendar_leaves_no_gaps_or_duplicates(spark, warehouse):
    for day in (date(1500, 1, 1), date(2026, 2, 1), None):
        loading.extend_calendar(
            warehouse, spark.createDataFrame([(day,)], "day date"), "day"
        )
    days = sorted(
        day for (day,) in collect_rows(warehouse.read("dim_date").select("fulldate"))
    )
    assert (days[0], days[-1]) == (date(1500, 1, 1), date(2026, 2, 1))
    assert len(days) == len(set(days)) == (days[-1] - days[0]).days + 1


def test_fact_ids_stay_unique_across_batches(spark, warehouse, data_dir, duck):
    read_table = inputs.order_tables(spark, data_dir)
    batches = {
        "old": "year(orderdate) < 2020",
        "none": "false",
        "new": "year(orderdate) >= 2020",
    }
    for name in (*batches, "old"):
        orders_df = read_table("raw_salesorderheader").where(batches[name])
        read_batch = override_tables(read_table, raw_salesorderheader=orders_df)
        sales_star.append_sales_facts(warehouse, read_batch, name)
    ids = collect_rows(warehouse.read("fact_sales").select("factid"))
    assert len(set(ids)) == len(ids) == len(duck.sql(sales_sql.LINE_FACTS).fetchall())
    assert warehouse.table("fact_sales").batches() == [*batches]


def test_task_retries_during_write_leave_no_partial_output(spark, warehouse):
    def fail_on_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    ids_df = spark.range(120_000, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    constants = dict.fromkeys(
        ["datekey", "avg_temperature_c", "avg_humidity_percent"], F.lit(1)
    )
    facts_df = ids_df.toDF("zone_id").withColumns(constants)
    loading.append_facts(warehouse, "fact_warehouse_temperature", facts_df, "first")
    counts = (
        F.count("*"),
        F.count_distinct("zone_id"),
        F.count_distinct("fact_temp_id"),
    )
    assert_rows_equal(
        warehouse.read("fact_warehouse_temperature").agg(*counts), [(120_000,) * 3]
    )


def test_merge_readings_is_idempotent(spark, warehouse, data_dir, duck):
    readings_df = inputs.readings(spark, data_dir)
    is_late = F.col("source_file") == "odd.csv"
    for name, predicate in (
        ("usual", ~is_late),
        ("late", is_late),
        ("usual", ~is_late),
    ):
        deliveries.merge_readings(warehouse, readings_df.where(predicate), name)
    table = deliveries.zone_days(warehouse)
    assert_matches_sql(
        table.read().select(*deliveries.DAILY_MEAN_COLUMNS),
        duck,
        sensors_sql.DAILY_MEANS,
    )
    assert table.read_batch("late").where("month(measurement_date) = 4").isEmpty()


def test_land_files_overwrites_raw_zone(warehouse, tmp_path):
    for path in ("old/gone.txt", "new/a/x.csv", "new/b/x.csv", "new/X.csv"):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    land_files(warehouse, tmp_path / "old")
    land_files(warehouse, tmp_path / "new")
    landed_df = warehouse.manifest().read().join(warehouse.raw_files().read(), "path")
    expected = [(b"new/a/x.csv", False), (b"new/b/x.csv", True), (b"new/X.csv", False)]
    assert_rows_equal(landed_df.select("content", "renamed"), expected)
    assert landed_df.select("landed_name").distinct().count() == 3


def test_staged_posts_are_cleaned_and_missing_summaries_skipped(
    spark, warehouse, caplog
):
    # Synthetic posts; one word list is deliberately malformed.
    posts = [
        ("a", 0.5, " POSITIVE\t", "[('bell', 9)]", RUN_DATE, ""),
        ("b", None, "positive", "[('bell', 1), ('cut', 1)", RUN_DATE, ""),
        ("c", 0.0, "not SURE", "[]", RUN_DATE, ""),
        ("d", 0.0, "Neutral", "[]", None, ""),
        ("e", 0.0, " ", None, RUN_DATE, ""),
    ]
    staged_df = spark.createDataFrame(posts, STAGED_CSV[POST_SUMMARY])
    warehouse.staged_csv(POST_SUMMARY).replace(staged_df)
    with caplog.at_level(logging.WARNING):
        lake_facts.load_staged_summaries(warehouse)

    facts_df = warehouse.read("fact_social_media_sentiment").drop("fact_sentiment_id")
    assert_rows_equal(
        facts_df, [(20250630, 1, 2, 0.5, "[('bell', 1)]"), (20250630, 4, 1, 0.0, "[]")]
    )
    rejected_df = warehouse.rejects("fact_social_media_sentiment").read()
    reasons = [("d", "no_date"), ("e", "no_category_name")]
    assert_rows_equal(rejected_df.select("tweet_text", "reason"), reasons)
    assert_rows_equal(
        warehouse.rejects("word_lists").read().select("tweet_text"), [("b",)]
    )
    assert caplog.text.count("Nothing is staged") == 2


def test_staged_word_lists_are_merged_and_malformed_ones_quarantined(spark, warehouse):
    # The last list is deliberately malformed.
    word_lists = [
        "[('bell', 2), ('tent', 1)]",
        "[('bell', 3)]",
        "[]",
        None,
        "[('bell', 9",
    ]
    staged_df = spark.createDataFrame(zip(word_lists), "top_words_json string")
    counts_df = lake_facts.count_staged_words(warehouse, staged_df)
    assert_rows_equal(
        counts_df.select(counts_df.columns[:2]), [("bell", 5), ("tent", 1)]
    )
    assert_rows_equal(
        warehouse.rejects("word_lists").read().select("top_words_json"),
        zip(word_lists[-1:]),
    )


def test_sentiment_history_accumulates_across_runs(spark, data_dir):
    history = jobs.lake_history_across_runs(spark, data_dir).collect()
    last_run_df = jobs.staged_summaries_load(spark, data_dir, date(2023, 5, 1))
    prior_rows = [
        row
        for row in history
        if "sentiment" in row.fact_table and row.datekey < 20230501
    ]
    assert_rows_equal(last_run_df, [row for row in history if row not in prior_rows])
    post_counts = [
        sum(r.measure_1 for r in prior_rows if r.datekey == day)
        for day in (20230201, 20230301)
    ]
    assert 0 < post_counts[0] < post_counts[1] and len(prior_rows) == 6


class TestRebuiltWarehouse:
    """Check one warehouse after a failed run, a rebuild, a refresh and a reset, in that order."""

    @pytest.fixture(scope="class")
    @staticmethod
    def history(spark, data_dir, tmp_path_factory):
        root = tmp_path_factory.mktemp("warehouse")
        source = ParquetSource(spark, data_dir)
        lake_args = (
            inputs.files(spark, data_dir),
            inputs.lexicon(spark, data_dir),
            RUN_DATE,
        )

        def take_snapshot():
            warehouse = Warehouse(spark, root)
            return {
                "totals": control_totals(warehouse),
                "violations": key_violations(warehouse),
                "staged": warehouse.staging("raw_person").read(),
                **{name: warehouse.read(name) for name in DIMENSIONS},
                "rejects": {
                    n: warehouse.rejects(n).read()
                    for n in warehouse.names_in("rejects")
                },
            }

        with pytest.raises(PhaseFailed) as exc_info:
            rebuild_warehouse(
                Warehouse(spark, root), FailingPersonSource(spark, data_dir), *lake_args
            )
        results = {"root": root, "failure": exc_info.value}
        results["sales after failure"] = Warehouse(spark, root).read("fact_sales")
        rebuild_warehouse(Warehouse(spark, root), source, *lake_args)
        results["rebuilt"] = take_snapshot()
        sales_star.refresh_sales_star(Warehouse(spark, root), source)
        refresh_lake(Warehouse(spark, root), *lake_args)
        results["refreshed"] = take_snapshot()
        reset_warehouse(Warehouse(spark, root))
        results["reset"] = take_snapshot()
        return results

    def test_failed_phase_is_reported_and_stops_downstream_phases(self, history):
        assert history["failure"].phase == "stage the order database"
        assert "the line went dead" in str(history["failure"])
        assert history["sales after failure"].isEmpty()

    def test_refresh_is_idempotent_for_dimensions_and_facts(self, history):
        for name in ("totals", *DIMENSIONS):
            assert_rows_equal(
                history["refreshed"][name], collect_rows(history["rebuilt"][name])
            )
        assert (
            history["refreshed"]["violations"].where("violation = 'repeated'").isEmpty()
        )

    def test_order_lines_missing_header_or_date_are_rejected_with_reason(
        self, history, duck
    ):
        expected_sql = """
            SELECT line.*, if(header.salesorderid IS NULL, 'no_header', 'no_order_date') AS reason
            FROM raw_salesorderdetail line
            LEFT JOIN raw_salesorderheader header USING (salesorderid)
            WHERE orderdate IS NULL"""
        assert_matches_sql(
            history["rebuilt"]["rejects"]["order_lines"], duck, expected_sql
        )

    def test_every_rejected_file_is_recorded_with_reason(self, history, lake):
        rejects = history["rebuilt"]["rejects"]
        table_names = ("sensor_files", "post_files", "report_files")
        reasons = dict(
            row for name in table_names for row in collect_rows(rejects[name])
        )
        assert set(reasons) == {
            entry[0] for entry in lake.accounts if entry[2] == "rejected"
        }
        assert reasons["tweets_latin.txt"] == "the file is not UTF-8"
        assert reasons["tweets.docx"] == "no reader for this type of file"
        assert "could not be decoded" in reasons["competitor_cut.docx"]

    def test_reject_reasons_identify_missing_or_invalid_fields(self, history):
        def get_reasons(table_name):
            return {
                reason
                for *_, reason in collect_rows(
                    history["rebuilt"]["rejects"][table_name]
                )
            }

        assert get_reasons("sensor_lines") == {"no_time", "bad_time", "no_zone"}
        assert get_reasons("report_records") == {
            "no_year",
            "no_revenue",
            "no_net_profit",
        }

    def test_staged_csv_files_have_a_header(self, history):
        parts = list(Path(history["root"], "csv", POST_SUMMARY).rglob("*.csv"))
        assert parts
        assert all(
            part.read_bytes().startswith(b"tweet_text,sentiment_score,")
            for part in parts
        )

    def test_reset_leaves_only_schemas_and_seed_categories(self, history):
        reset = history["reset"]
        assert_rows_equal(
            reset["totals"].where("row_count > 0"),
            [("dim_sentiment_category", 3, None)],
        )
        seed_rows = enumerate(["Positive", "Negative", "Neutral"], 1)
        assert_rows_equal(reset["dim_sentiment_category"], seed_rows)
        assert reset["staged"].isEmpty()
        assert reset["staged"].schema == history["rebuilt"]["staged"].schema
