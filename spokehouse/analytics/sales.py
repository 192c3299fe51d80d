"""Sales reports. Unlike the sales fact, they count each order line once, without vendor fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.amounts import MONEY_TYPE
from spokehouse.operators import sales
from spokehouse.operators.numbering import rank_rows
from spokehouse.operators.sales import ReadTable

# An HLL sketch with 2^13 buckets estimates distinct counts with a standard error of about 1%.
BUYER_SKETCH_LG_K = 13


def compute_vendor_fanout(read: ReadTable) -> DataFrame:
    """Compare each product's actual sales with the fact table total inflated by vendor fan-out."""
    product_sales = (
        sales.dated_lines(read)
        .where(F.col("productid").isNotNull())
        .groupBy("productid")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(sales.line_amount()).alias("line_sales"),
        )
    )
    vendor_stats = (
        read("raw_productvendor")
        .groupBy("productid")
        .agg(
            F.count("*").alias("vendor_count"),
            F.min("businessentityid").alias("lowest_vendorid"),
        )
    )
    fanout = F.coalesce("vendor_count", F.lit(1))
    fact_total = (F.col("line_sales") * fanout).cast(MONEY_TYPE)
    return product_sales.join(vendor_stats, "productid", "left").select(
        "productid",
        F.zeroifnull("vendor_count").alias("vendor_count"),
        "lowest_vendorid",
        "line_count",
        "line_sales",
        (F.col("line_count") * fanout).alias("fact_rows"),
        fact_total.alias("fact_sales_total"),
        (fact_total - F.col("line_sales")).cast(MONEY_TYPE).alias("overstated"),
    )


def compute_store_rollup(read: ReadTable) -> DataFrame:
    """Roll up orders, units and sales by store and month, store and year, store, and overall."""
    orders = sales.with_store(sales.order_totals(read), read)
    monthly = orders.groupBy(
        "storeid",
        F.year("orderdate").alias("year"),
        F.month("orderdate").alias("month"),
    ).agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_sales").alias("total_sales"),
    )
    measures = ("order_count", "quantity", "total_sales")
    grain = (
        F.when(F.grouping("storeid") == 1, "all")
        .when(F.grouping("year") == 1, "store")
        .when(F.grouping("month") == 1, "year")
        .otherwise("month")
    )
    return (
        monthly.rollup("storeid", "year", "month")
        .agg(
            grain.alias("grain"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .join(sales.stores(read), "storeid", "left")
        .select("grain", "storeid", "year", "month", "storename", *measures)
    )


def rank_salespeople(read: ReadTable) -> DataFrame:
    """Rank employees by yearly sales within their department and add the year-over-year change."""
    yearly = (
        sales.order_totals(read)
        .dropna(subset=["salespersonid", "total_sales"])
        .groupBy(
            F.year("orderdate").alias("year"),
            F.col("salespersonid").alias("employeeid"),
        )
        .agg(F.sum("total_sales").alias("total_sales"))
    )
    prior_year = Window.partitionBy("employeeid").orderBy("year").rangeBetween(-1, -1)
    change = (F.col("total_sales") - F.max("total_sales").over(prior_year)).cast(
        MONEY_TYPE
    )
    enriched = yearly.withColumn("sales_change", change).join(
        sales.employees(read), "employeeid"
    )
    ranked = rank_rows(enriched, "rank", "total_sales", group=["department", "year"])
    return ranked.select(
        "year",
        "employeeid",
        "fullname",
        "department",
        "total_sales",
        F.col("rank").cast("int").alias("department_rank"),
        "sales_change",
    )


def compute_customer_rfm(read: ReadTable) -> DataFrame:
    """Compute recency, frequency, spend and favourite product per customer, including non-buyers."""
    order_history = (
        sales.order_totals(read)
        .groupBy("customerid")
        .agg(
            F.count("*").alias("order_count"),
            F.to_date(F.min("orderdate")).alias("first_order_date"),
            F.to_date(F.max("orderdate")).alias("last_order_date"),
            F.sum("total_sales").alias("total_sales"),
        )
    )
    favourites = (
        sales.basket_items(read)
        .join(sales.dated_orders(read), "salesorderid")
        .groupBy("customerid", "productid")
        .count()
        .groupBy("customerid")
        .agg(
            F.min(F.struct(-F.col("count"), "productid"))["productid"].alias(
                "favourite"
            )
        )
    )
    return (
        sales.customers(read)
        .join(order_history, "customerid", "left")
        .join(favourites, "customerid", "left")
        .select(
            "customerid",
            "name",
            F.zeroifnull("order_count").alias("order_count"),
            "first_order_date",
            "last_order_date",
            F.zeroifnull("total_sales").cast(MONEY_TYPE).alias("total_sales"),
            F.col("favourite").alias("favourite_productid"),
        )
    )


def estimate_buyers(read: ReadTable) -> DataFrame:
    """Estimate distinct buyers per product, by year and overall (period ``all``).

    Order lines are scanned once: the overall estimate merges the yearly HLL sketches.
    """
    yearly = (
        sales.dated_lines(read)
        .where(F.col("productid").isNotNull() & F.col("customerid").isNotNull())
        .groupBy("productid", F.year("orderdate").alias("year"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customerid", BUYER_SKETCH_LG_K).alias("sketch"),
        )
    )
    periods = F.explode(F.array(F.format_string("%04d", "year"), F.lit("all")))
    return (
        yearly.withColumn("period", periods)
        .groupBy("productid", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def compute_department_sales(read: ReadTable) -> DataFrame:
    """Compute yearly sales by the salesperson's department as of the order date.

    Overlapping assignments are resolved by latest start date, then lowest department id. Orders are
    pre-aggregated, so the range join matches each assignment at most once per salesperson and day.
    """
    sums = F.sum("order_count").alias("order_count"), F.sum("total_sales").alias(
        "total_sales"
    )
    daily = (
        sales.order_totals(read)
        .where(F.col("salespersonid").isNotNull())
        .withColumn("order_count", F.lit(1))
        .groupBy("salespersonid", F.to_date("orderdate").alias("day"))
        .agg(*sums)
    )
    join_expr = "businessentityid = salespersonid AND day BETWEEN startdate AND nvl(enddate, day)"
    window = Window.partitionBy("salespersonid", "day").orderBy(
        F.desc("startdate"), "departmentid"
    )
    yearly = (
        daily.join(read("raw_employeedepartmenthistory"), F.expr(join_expr), "left")
        .withColumn("choice", F.row_number().over(window))
        .where("choice = 1")
        .groupBy(F.year("day").alias("year"), "departmentid")
        .agg(F.count_distinct("salespersonid").alias("salesperson_count"), *sums)
    )
    enriched = yearly.join(sales.departments(read), "departmentid", "left")
    return enriched.select("year", "departmentid", "department", *yearly.columns[2:])
