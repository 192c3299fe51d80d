"""Build sales dimensions and facts from the order database."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.amounts import line_total
from spokehouse.functions.dates import date_key
from spokehouse.functions.text import full_name
from spokehouse.operators.joins import broadcast_if_small

# Reads an order database table by name, from either the source or a staged copy.
ReadTable = Callable[[str], DataFrame]

EMPLOYEE_TYPES = ("EM", "SP")

_ORDER_COLUMNS = ("salesorderid", "orderdate", "customerid", "salespersonid")


def products(read: ReadTable) -> DataFrame:
    """Return the product dimension rows."""
    return read("raw_product").select("productid", "name", "color", "size", "weight")


def customers(read: ReadTable) -> DataFrame:
    """Return customers that have a matching person record, enriched with its attributes."""
    persons = read("raw_person").select(
        F.col("businessentityid").alias("personid"),
        full_name(F.col("firstname"), F.col("lastname")).alias("name"),
        "title",
        F.col("additionalcontactinfo").alias("demographic"),
    )
    accounts = read("raw_customer").join(persons, "personid")
    return accounts.select("customerid", "name", "title", "demographic")


def stores(read: ReadTable) -> DataFrame:
    """Return store IDs and names."""
    return _read_org_units(read, "store").toDF("storeid", "storename")


def vendors(read: ReadTable) -> DataFrame:
    """Return vendor IDs and names."""
    return _read_org_units(read, "vendor").toDF("vendorid", "vendorname")


def departments(read: ReadTable) -> DataFrame:
    """Return department IDs and names."""
    return _read_org_units(read, "department").toDF("departmentid", "department")


def _read_org_units(read: ReadTable, unit_type: str) -> DataFrame:
    return (
        read("raw_orgunit")
        .where(F.col("unittype") == unit_type)
        .select("unitid", "name")
    )


def active_assignments(read: ReadTable) -> DataFrame:
    """Return department assignments with no end date."""
    return read("raw_employeedepartmenthistory").where(F.col("enddate").isNull())


def employees(read: ReadTable) -> DataFrame:
    """Return employees that have a current department, using the first by name if several."""
    current_departments = (
        active_assignments(read)
        .join(departments(read), "departmentid")
        .groupBy("businessentityid")
        .agg(F.min("department").alias("department"))
    )
    staff = read("raw_person").where(F.col("persontype").isin(*EMPLOYEE_TYPES))
    return staff.join(current_departments, "businessentityid").select(
        F.col("businessentityid").alias("employeeid"),
        full_name(F.col("firstname"), F.col("lastname")).alias("fullname"),
        "jobtitle",
        "department",
    )


SALES_DIMENSIONS: dict[str, Callable[[ReadTable], DataFrame]] = {
    "dim_product": products,
    "dim_customer": customers,
    "dim_store": stores,
    "dim_vendor": vendors,
    "dim_employee": employees,
}


def line_amount() -> Column:
    """Return the expression for an order line's total after discount."""
    return line_total(F.col("orderqty"), F.col("unitprice"), F.col("unitpricediscount"))


def dated_orders(read: ReadTable) -> DataFrame:
    """Return order headers with a non-null order date. Only their lines count as sales."""
    headers = read("raw_salesorderheader").where(F.col("orderdate").isNotNull())
    return headers.select(*_ORDER_COLUMNS)


def dated_lines(read: ReadTable) -> DataFrame:
    """Join order lines to dated orders, adding the order date, customer and salesperson."""
    return read("raw_salesorderdetail").join(dated_orders(read), "salesorderid")


def order_totals(read: ReadTable) -> DataFrame:
    """Compute ``quantity`` and ``total_sales`` for each dated order that has lines.

    Lines are aggregated before the join, so even a very large order shuffles only a few rows.
    """
    totals = (
        read("raw_salesorderdetail")
        .groupBy("salesorderid")
        .agg(
            F.sum("orderqty").alias("quantity"),
            F.sum(line_amount()).alias("total_sales"),
        )
    )
    return totals.join(dated_orders(read), "salesorderid")


def basket_items(read: ReadTable) -> DataFrame:
    """Return distinct (order, product) pairs."""
    lines = read("raw_salesorderdetail").where(F.col("productid").isNotNull())
    return lines.select("salesorderid", "productid").distinct()


def with_store(orders: DataFrame, read: ReadTable) -> DataFrame:
    """Add the ``storeid`` of each row's customer."""
    return orders.join(
        read("raw_customer").select("customerid", "storeid"), "customerid", "left"
    )


def build_sales_facts(read: ReadTable, single_vendor: bool = False) -> DataFrame:
    """Build one fact row per dated order line and product vendor."""
    return build_facts_from_lines(placed_lines(read), read, single_vendor).drop(
        "line_no"
    )


def placed_lines(
    read: ReadTable, incremental: bool = False, join_hint: str = "merge"
) -> DataFrame:
    """Left join order lines to their order's date, customer, store and salesperson.

    For lines without a dated order, ``rejected`` holds the original row and a ``reason``.
    ``line_no`` is unique even across duplicate lines. It is assigned before any shuffle, so it is
    stable across task retries when the lines are read from files.

    Set ``incremental`` when the headers are a single batch. Their size is then checked, and a small
    batch is broadcast to avoid shuffling the lines. Otherwise the join uses ``join_hint``.
    """
    lines = read("raw_salesorderdetail")
    headers = read("raw_salesorderheader")
    orders = with_store(
        headers.select(*_ORDER_COLUMNS, F.lit(True).alias("has_header")), read
    )
    # Spark can't estimate the joined orders' size and may broadcast highly compressed lines instead.
    orders = (
        broadcast_if_small(orders, otherwise=join_hint)
        if incremental
        else orders.hint(join_hint)
    )
    reason = (
        F.when(F.col("has_header"), "no_order_date")
        .otherwise("no_header")
        .alias("reason")
    )
    numbered_lines = lines.withColumn("line_no", F.monotonically_increasing_id())
    return numbered_lines.join(orders, "salesorderid", "left").select(
        "line_no",
        "salesorderid",
        "salesorderdetailid",
        "productid",
        "customerid",
        "storeid",
        F.col("salespersonid").alias("employeeid"),
        date_key(F.col("orderdate")).alias("datekey"),
        "orderqty",
        "unitprice",
        "unitpricediscount",
        F.year("orderdate").alias("order_year"),
        F.when(F.isnull("orderdate"), F.struct(*lines.columns, reason)).alias(
            "rejected"
        ),
    )


def build_facts_from_lines(
    lines: DataFrame, read: ReadTable, single_vendor: bool = False
) -> DataFrame:
    """Build one fact row per dated line from :func:`placed_lines` and product vendor.

    The vendor join fans out: each row has the line's full amounts, so a sum counts a line once per
    vendor. With ``single_vendor``, each line appears only once, with its lowest vendor ID.
    """
    vendor_id = F.col("businessentityid").alias("vendorid")
    product_vendors = read("raw_productvendor").select("productid", vendor_id)
    if single_vendor:
        product_vendors = product_vendors.groupBy("productid").agg(
            F.min("vendorid").alias("vendorid")
        )
    return (
        lines.where(F.col("order_year").isNotNull())
        .join(product_vendors, "productid", "left")
        .select(
            "line_no",
            "salesorderid",
            "salesorderdetailid",
            "productid",
            "customerid",
            "storeid",
            "vendorid",
            "employeeid",
            "datekey",
            F.col("orderqty").cast("int").alias("qtyproduct"),
            "unitprice",
            F.col("unitpricediscount").alias("unitpricedisc"),
            line_amount().alias("totalpenjualan"),
            "order_year",
        )
    )


def override_tables(read: ReadTable, **tables: DataFrame) -> ReadTable:
    """Return a reader that looks up names in ``tables`` and falls back to ``read``."""
    return lambda name: tables[name] if name in tables else read(name)
