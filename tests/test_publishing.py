"""Tests for publishing to a directory by copying files, with a fallback to Spark writes."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from spokehouse import Warehouse
from spokehouse.plans import publishing
from spokehouse.plans.phases import PhaseFailed
from spokehouse.schemas import POST_SUMMARY, REPORT_SUMMARY, STAGED_CSV, STAR_TABLES
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def stocked(spark, tmp_path_factory):
    """Build overwritten, appended, cleared and unwritten tables, including nulls and duplicates."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("stocked") / "a warehouse")
    facts = warehouse.table("fact_sales")
    stores = warehouse.table("dim_store")
    for years in ([1999], [2020, 2020, 2021]):
        rows = [{"factid": year, "order_year": year} for year in years]
        facts.replace(spark.createDataFrame(rows, facts.schema).coalesce(1))
    for rows in ([(1, "a"), (1, "a")], [(None, None)]):
        stores.append(spark.createDataFrame(rows, stores.schema))
    vendors = warehouse.table("dim_vendor")
    vendors.replace(spark.createDataFrame([(1, "gone")], vendors.schema))
    vendors.clear()
    # A synthetic post and company.
    posts_df = spark.createDataFrame(
        [{"tweet_text": ' a,"b"\n'}], STAGED_CSV[POST_SUMMARY]
    )
    warehouse.staging(POST_SUMMARY).replace(posts_df)
    reports_df = spark.createDataFrame(
        [{"company_name": "A"}], STAGED_CSV[REPORT_SUMMARY]
    )
    warehouse.staged_csv(REPORT_SUMMARY).replace(reports_df)
    return warehouse


def assert_published(warehouse, output_dir):
    tables = {name: warehouse.read(name).drop("order_year") for name in STAR_TABLES}
    tables |= {name: warehouse.staged_csv(name).read() for name in STAGED_CSV}
    tables[POST_SUMMARY] = warehouse.staging(POST_SUMMARY).read()
    for name, source_df in tables.items():
        published = pq.read_table(output_dir / name)
        assert_rows_equal(source_df, (row.values() for row in published.to_pylist()))
        assert (
            warehouse.spark.read.parquet(str(output_dir / name)).dtypes
            == source_df.dtypes
        )
        assert (output_dir / name / "_SUCCESS").exists()


def test_publish_copies_only_current_files_without_rewriting(stocked, tmp_path):
    output_dir = tmp_path / "100% public"
    write_parquet = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write_parquet
    ) as spy:
        for _ in range(2):
            publishing.publish_warehouse(stocked, output_dir)
    assert_published(stocked, output_dir)
    rewritten = {Path(call.args[1]).name for call in spy.call_args_list}
    assert not rewritten & {"fact_sales", "dim_store", POST_SUMMARY}


def test_publish_to_spark_only_filesystem_produces_same_tables(
    spark, stocked, tmp_path
):
    mount_key = "fs.viewfs.mounttable.publishing.link./public"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    publishing.publish_warehouse(stocked, "viewfs://publishing/public")
    assert_published(stocked, tmp_path)


def test_failed_copy_raises_and_preserves_published_tables(stocked, tmp_path):
    publishing.publish_warehouse(stocked, tmp_path)
    with mock.patch.object(publishing, "copy_files", side_effect=OSError("disk full")):
        with pytest.raises(PhaseFailed, match="disk full"):
            publishing.publish_warehouse(stocked, tmp_path)
    assert_published(stocked, tmp_path)
