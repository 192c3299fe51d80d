"""Tests for the physical plan properties that the jobs rely on at scale."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spokehouse.analytics.overview import reconcile_sales
from spokehouse.operators import graph
from spokehouse.operators.sales import build_sales_facts, override_tables
from spokehouse.plans.sales_star import refresh_sales_star
from spokehouse.queries import files, finance, inputs, sales, sensors, social
from spokehouse.session import SCRATCH_DIR_CONFIG_KEY, materialize, scratch_path
from spokehouse.sources.parquet import ParquetSource
from tests.helpers import LARGE_DATA_CONF, get_executed_plan, session_settings


@pytest.mark.parametrize(
    "query",
    [
        files.file_inventory,
        social.post_sentiment_scores,
        social.post_top_words,
        finance.statement_records,
    ],
    ids=lambda query: query.__name__,
)
def test_row_level_text_queries_do_not_shuffle(spark, data_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, data_dir))


def test_python_udf_is_evaluated_once_per_document(spark, data_dir):
    assert (
        get_executed_plan(finance.company_financials(spark, data_dir)).count(
            "EvalPython"
        )
        == 1
    )


def test_word_cloud_scans_posts_once_and_applies_top_k_before_shuffle(spark, data_dir):
    plan = get_executed_plan(social.word_cloud_top_words(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "Python" not in plan
    assert ", 51, Partial" in plan
    assert "TakeOrderedAndProject(limit=100" in plan


def test_zone_day_climate_pushes_down_filters_and_prunes_columns(spark, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(sensors.zone_day_climate(spark, data_dir))
    assert "EqualTo(zone_id,A1)" in plan
    assert "StringStartsWith(reading_time,2023-01-01)" in plan
    assert "source_file" not in plan


def test_reports_do_not_force_broadcast_of_unbounded_tables(spark, data_dir):
    with session_settings(spark, LARGE_DATA_CONF):
        for query in (
            sales.store_sales_rollup,
            sales.customer_value,
            sales.orphan_key_audit,
        ):
            plan = get_executed_plan(query(spark, data_dir))
            assert "Broadcast" not in plan
            assert "SinglePartition" not in plan


def test_sales_refresh_scans_order_lines_and_facts_once_each(
    spark, warehouse, data_dir
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_write_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with mock.patch.object(DataFrameWriter, "__init__", capture_write_plan):
            refresh_sales_star(warehouse, ParquetSource(spark, data_dir))
        plans.append(get_executed_plan(reconcile_sales(warehouse)))
    for table in ("staging/raw_salesorderdetail", "star/fact_sales"):
        assert "".join(plans).count(table) == 1


def test_hot_order_and_product_keys_use_skew_joins(spark, data_dir):
    row_id = F.col("id")
    lines_df = spark.range(60_000, numPartitions=8).select(
        row_id.alias("salesorderdetailid"),
        F.when(row_id % 2 == 0, 1).otherwise(row_id % 600).alias("salesorderid"),
        F.when(row_id % 3 > 0, 777).otherwise(row_id).alias("productid"),
        *(
            F.lit(1).alias(name)
            for name in ("orderqty", "unitprice", "unitpricediscount")
        ),
    )
    read_table = override_tables(
        inputs.order_tables(spark, data_dir), raw_salesorderdetail=lines_df
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, LARGE_DATA_CONF | skew_conf):
        plan = get_executed_plan(build_sales_facts(read_table))
    assert "Join(skew=true) [salesorderid" in plan
    assert "Join(skew=true) [productid" in plan


@pytest.mark.parametrize(
    ("links_per_shard", "join"), [(100, "Broadcast"), (99, "Shuffled")]
)
def test_page_rank_iteration_does_not_shuffle_edges(
    spark, monkeypatch, links_per_shard, join
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", capture_plan_and_materialize)
    edges_df = spark.range(200).selectExpr("id % 50", "50 + id DIV 4", "1")
    with session_settings(spark, LARGE_DATA_CONF):
        graph.page_rank(edges_df, steps=1, links_per_shard=links_per_shard)
    plan_above_edge_scan = (
        plans[-1].split(f"{join}HashJoin")[1].split("InMemoryTableScan")[0]
    )
    assert "Exchange" not in plan_above_edge_scan


def test_intermediate_results_are_written_to_shared_scratch_dir(spark):
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY)
    assert scratch_path(spark, "example").startswith(scratch_dir)
    checkpointed_rdd = (
        materialize(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert scratch_dir in checkpointed_rdd.getCheckpointFile().get()


def test_scratch_path_raises_on_cluster_without_shared_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONFIG_KEY):
        scratch_path(mock_spark, "example")
