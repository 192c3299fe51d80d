"""Tests that loads avoid rescanning a table to get a few rows or aggregates."""

from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F

from spokehouse import Warehouse
from spokehouse.analytics.overview import control_totals
from spokehouse.plans.setup import reset_warehouse
from spokehouse.queries import jobs
from spokehouse.session import stored, unsorted_writes
from spokehouse.sources.tables import Table
from tests.helpers import (
    assert_rows_equal,
    collect_rows,
    session_settings,
    write_tables,
)

ORDER_DATE = datetime(2021, 5, 1)
SALE = {
    "productid": 1,
    "orderqty": 1,
    "unitprice": Decimal(3),
    "unitpricediscount": Decimal(1),
}

# Order 2 has no date and order 3 has no header. Lines are duplicated; one has no product or amount.
TABLES = {
    "raw_salesorderheader": [
        {"salesorderid": 1, "orderdate": ORDER_DATE},
        {"salesorderid": 2},
    ],
    "raw_salesorderdetail": [
        *(
            {"salesorderid": order_id, **SALE}
            for order_id in [1] * 20 + [2, 2, 3, None]
        ),
        {"salesorderid": 1},
    ],
    "raw_product": [{"productid": 1}],
    "raw_productvendor": [
        {"productid": 1, "businessentityid": vendor_id} for vendor_id in (7, 8)
    ],
    "raw_orgunit": [{"unitid": 7, "unittype": "vendor"}],
}


def count_scanned_rows(df):
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (df := df.select("*")).collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def rebuild(spark, base_dir, tables):
    """Run a full rebuild and return the reopened warehouse, totals and each table's last write."""
    warehouse = Warehouse(spark, base_dir / "warehouse")
    with (
        mock.patch.object(Warehouse, "scratch", return_value=warehouse),
        mock.patch.object(
            Table, "_write", autospec=True, side_effect=Table._write
        ) as write_spy,
    ):
        totals = jobs.full_warehouse_rebuild(
            spark, write_tables(base_dir / "tables", tables)
        )
    calls = (call.args for call in write_spy.call_args_list)
    last_writes = {
        table.path.removeprefix(f"{warehouse.root}/"): df for table, df, *_ in calls
    }
    return {
        "warehouse": Warehouse(spark, warehouse.root),
        "totals": totals,
        **last_writes,
    }


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    return rebuild(spark, tmp_path_factory.mktemp("rebuilt"), TABLES)


def test_order_line_rejects_scan_only_rejected_rows(rebuilt):
    rejects = (
        rebuilt["warehouse"]
        .rejects("order_lines")
        .read()
        .select("salesorderid", "reason")
    )
    assert_rows_equal(
        rejects, [(2, "no_order_date")] * 2 + [(3, "no_header"), (None, "no_header")]
    )
    assert count_scanned_rows(rebuilt["rejects/order_lines"]) == 4


def test_sales_key_rejects_scan_only_unknown_keys(rebuilt):
    rejects = rebuilt["warehouse"].rejects("sales_keys").read()
    assert_rows_equal(rejects, [("fact_sales", "vendorid", 8, 20, "unknown_key")])
    assert count_scanned_rows(rebuilt["rejects/sales_keys"]) == 1


def test_rebuild_control_totals_do_not_scan_fact_sales(rebuilt):
    totals = rebuilt["totals"]
    assert ("fact_sales", 41, 80) in collect_rows(totals)
    assert_rows_equal(totals, collect_rows(control_totals(rebuilt["warehouse"])))
    assert not [file for file in totals.inputFiles() if "star/fact_sales" in file]


def test_empty_rebuild_supports_control_totals_and_reset(spark, tmp_path):
    result = rebuild(spark, tmp_path, {})
    assert ("fact_sales", 0, None) in collect_rows(result["totals"])
    assert_rows_equal(
        result["totals"], collect_rows(control_totals(result["warehouse"]))
    )
    reset_warehouse(result["warehouse"])


def test_truncated_dimension_is_not_scanned_for_existing_members(rebuilt):
    assert not [
        file for file in rebuilt["star/dim_product"].inputFiles() if "/star/" in file
    ]


def test_unsorted_writes_skips_sort_for_two_partitions(spark):
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    df = spark.range(10, numPartitions=1).withColumn("even", F.col("id") % 2 == 0)

    def get_write_plan():
        query = "EXPLAIN INSERT INTO halves SELECT * FROM {rows}"
        return spark.sql(query, rows=df).first().plan

    with unsorted_writes(spark):
        partitioned_df = stored(df, "halves", partition_by="even")
        partitioned_df.createOrReplaceTempView("halves")
        assert "Sort" not in get_write_plan()
    assert "Sort" in get_write_plan()
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )
    assert_rows_equal(partitioned_df, collect_rows(df))
    spark.catalog.dropTempView("halves")
