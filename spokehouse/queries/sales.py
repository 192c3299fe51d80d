"""Queries over the order database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import serving
from spokehouse.analytics import sales as reports
from spokehouse.analytics.accounts import build_account_groups
from spokehouse.analytics.baskets import compute_product_pairs
from spokehouse.analytics.overview import reconcile_sales
from spokehouse.operators import sales
from spokehouse.operators.calendar import build_calendar
from spokehouse.operators.integrity import find_orphan_keys, union_all
from spokehouse.plans import sales_star
from spokehouse.plans.refresh import refresh_lake
from spokehouse.queries import inputs
from spokehouse.schemas import SALES_FOREIGN_KEYS, ForeignKey
from spokehouse.session import run_concurrently
from spokehouse.sources.parquet import ParquetSource
from spokehouse.warehouse import Warehouse


def _build_dimensions(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    sales_star.load_dimensions(warehouse, inputs.order_tables(spark, data_dir), *names)
    return warehouse


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension and return its stored rows."""
    return _build_dimensions(spark, data_dir, "dim_product").read("dim_product")


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension and return its stored rows."""
    return _build_dimensions(spark, data_dir, "dim_customer").read("dim_customer")


def dim_employee_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee dimension and return its stored rows."""
    return _build_dimensions(spark, data_dir, "dim_employee").read("dim_employee")


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a date dimension covering every order date and return its stored rows."""
    return _build_dimensions(spark, data_dir, "dim_date").read("dim_date")


def dim_store_vendor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store and vendor dimensions and return the union of their members."""
    names = ("dim_store", "dim_vendor")
    warehouse = _build_dimensions(spark, data_dir, *names)
    return union_all(
        warehouse.read(name)
        .select(F.lit(name), "*")
        .toDF("dim_table", "member_id", "member_name")
        for name in names
    )


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact table, one row per order line and vendor, and return its stored rows."""
    warehouse = Warehouse.scratch(spark)
    sales_star.load_sales_facts(warehouse, inputs.order_tables(spark, data_dir))
    return warehouse.read("fact_sales").drop("order_year")


def sales_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order database, load the sales star, and reconcile it month by month."""
    warehouse = Warehouse.scratch(spark)
    sales_star.refresh_sales_star(warehouse, ParquetSource(spark, data_dir))
    return reconcile_sales(warehouse)


def fact_sales_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append orders in three batches by modified date and return totals per batch and year.

    Simulates a restart after batch 2. The second run replays that batch without duplicating it.
    """
    read_table = inputs.order_tables(spark, data_dir)
    root = Warehouse.scratch(spark).root
    modified_year = F.year("modifieddate")
    batch_no = (
        F.when(modified_year < 2020, 1).when(modified_year < 2024, 2).otherwise(3)
    )
    for run_batch_ids in ((1, 2), (2, 3)):
        warehouse = Warehouse(spark, root)
        for batch_id in run_batch_ids:
            orders = read_table("raw_salesorderheader").where(batch_no == batch_id)
            read_batch_table = sales.override_tables(
                read_table, raw_salesorderheader=orders
            )
            sales_star.append_sales_facts(warehouse, read_batch_table, str(batch_id))
    facts = warehouse.table("fact_sales").read_with_batch()
    return facts.groupBy(
        F.col("batch").cast("int").alias("batch_no"), "order_year"
    ).agg(
        F.count("*").alias("fact_rows"),
        F.sum("qtyproduct").alias("quantity"),
        F.sum("totalpenjualan").alias("total_sales"),
    )


def _build_sales_star(
    spark: SparkSession, data_dir: str, *dimensions: str, one_vendor: bool = False
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    read_table = inputs.order_tables(spark, data_dir)
    run_concurrently(
        spark,
        lambda: sales_star.load_dimensions(
            warehouse, read_table, "dim_date", *dimensions
        ),
        lambda: sales_star.replace_sales_facts(warehouse, read_table, one_vendor),
    )
    return warehouse


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time total sales per product name from the star schema."""
    return serving.sales_by_product(_build_sales_star(spark, data_dir, "dim_product"))


def sales_by_product_in_year(
    spark: SparkSession, data_dir: str, year: int | None = 2010
) -> DataFrame:
    """Return total sales per product name for ``year`` from the star schema."""
    return serving.sales_by_product(
        _build_sales_star(spark, data_dir, "dim_product"), year
    )


def sales_by_product_single_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per product name, using one vendor per order line to avoid fan-out."""
    return serving.sales_by_product(
        _build_sales_star(spark, data_dir, "dim_product", one_vendor=True)
    )


def vendor_sales_since(
    spark: SparkSession, data_dir: str, first_year: int = 2020
) -> DataFrame:
    """Query the star schema with SQL for yearly sales per vendor from ``first_year`` onward."""
    query = """
        SELECT vendorid, vendorname, year, quantity, total_sales
        FROM (
            SELECT vendorid, year, sum(qtyproduct) AS quantity, sum(totalpenjualan) AS total_sales
            FROM fact_sales JOIN dim_date USING (datekey)
            WHERE order_year >= :first_year
            GROUP BY vendorid, year
        ) JOIN dim_vendor USING (vendorid)"""
    return serving.sql(
        _build_sales_star(spark, data_dir, "dim_vendor"),
        query,
        {"first_year": first_year},
    )


def orphan_key_audit(
    spark: SparkSession,
    data_dir: str,
    keys: tuple[ForeignKey, ...] = SALES_FOREIGN_KEYS,
) -> DataFrame:
    """Count fact rows per foreign key value missing from its dimension or the default calendar.

    Landing files are loaded only if ``keys`` references a fact table built from them.
    """
    read_table = inputs.order_tables(spark, data_dir)
    lake = Warehouse.scratch(spark)
    tables = {
        name: build_dim(read_table)
        for name, build_dim in sales.SALES_DIMENSIONS.items()
    }
    tables |= {
        "dim_date": build_calendar(spark),
        "fact_sales": sales.build_sales_facts(read_table),
    }
    if any(key.fact not in tables for key in keys):
        files = inputs.files(spark, data_dir)
        lexicon = inputs.lexicon(spark, data_dir)
        refresh_lake(lake, files, lexicon, inputs.RUN_DATE)
    orphans = find_orphan_keys(sales.override_tables(lake.read, **tables), keys)
    return orphans.groupBy("key_column", "key_value").agg(
        F.sum("fact_rows").alias("fact_rows")
    )


def vendor_fanout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the vendor join fan-out overstates each product's sales."""
    return reports.compute_vendor_fanout(inputs.order_tables(spark, data_dir))


def store_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, units and sales by store, year and month, including totals."""
    return reports.compute_store_rollup(inputs.order_tables(spark, data_dir))


def salesperson_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople by yearly sales within their department."""
    return reports.rank_salespeople(inputs.order_tables(spark, data_dir))


def department_sales_as_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales by the salesperson's department as of the order date."""
    return reports.compute_department_sales(inputs.order_tables(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, monetary value (RFM) and favourite product."""
    return reports.compute_customer_rfm(inputs.order_tables(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with support and lift."""
    return compute_product_pairs(
        sales.basket_items(inputs.order_tables(spark, data_dir))
    )


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct buyer count for each product, per year and overall."""
    return reports.estimate_buyers(inputs.order_tables(spark, data_dir))


def customer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accounts connected by a shared person or store to the same buying group."""
    return build_account_groups(inputs.order_tables(spark, data_dir))
