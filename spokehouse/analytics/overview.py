"""Cross-table reports: load reconciliation and daily metrics across all domains."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.amounts import MONEY_TYPE
from spokehouse.operators.integrity import (
    find_duplicate_keys,
    find_orphan_keys,
    union_all,
)
from spokehouse.schemas import (
    FINANCIAL,
    FOREIGN_KEYS,
    POST_SUMMARY,
    REPORT_SUMMARY,
    SALES_FOREIGN_KEYS,
    SALES_KEY_USAGE,
    SENSOR_SUMMARY,
    SENTIMENT,
    STAR_TABLES,
    TEMPERATURE,
    LakeFact,
)
from spokehouse.warehouse import Warehouse

# The measure used to reconcile each fact and summary table against its source.
CONTROL_MEASURES = {
    "fact_sales": "totalpenjualan",
    "fact_warehouse_temperature": "avg_temperature_c",
    "fact_social_media_sentiment": "tweet_count",
    "fact_financial": "revenue",
    SENSOR_SUMMARY: "avg_temperature_c",
    POST_SUMMARY: "length(tweet_text)",
    REPORT_SUMMARY: "extracted_revenue",
}


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each star schema table's row count and, for facts, the sum of its control measure."""
    return compute_table_totals({name: warehouse.read(name) for name in STAR_TABLES})


def compute_table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row counts and control totals for any named tables, such as published copies."""

    def select_measure(name: str) -> DataFrame:
        measure = (
            f"CAST({CONTROL_MEASURES.get(name, 'NULL')} AS {MONEY_TYPE}) AS measure"
        )
        return tables[name].selectExpr(f"'{name}' AS table_name", "1 AS row", measure)

    # Add a placeholder row per table so that empty tables still appear in the result.
    spark = next(iter(tables.values())).sparkSession
    table_names = spark.range(1, numPartitions=1).select(F.explode(F.lit([*tables])))
    rows = union_all([table_names.toDF("table_name"), *map(select_measure, tables)])
    return rows.groupBy("table_name").agg(
        F.count("row").alias("row_count"), F.sum("measure").alias("control_total")
    )


def compute_totals_after_rebuild(warehouse: Warehouse) -> DataFrame:
    """Compute :func:`control_totals` right after a rebuild, without rescanning ``fact_sales``.

    Reuses the daily counts and sums from the rebuild's key check. These are complete because every
    fact row has a date.
    """
    daily = (
        warehouse.staging(SALES_KEY_USAGE)
        .read()
        .where(F.col("key_column") == "datekey")
    )
    sales = daily.agg(
        F.lit("fact_sales"), F.zeroifnull(F.sum("fact_rows")), F.sum("total_sales")
    )
    return (
        control_totals(warehouse)
        .where(F.col("table_name") != "fact_sales")
        .union(sales)
    )


def reconcile_sales(warehouse: Warehouse) -> DataFrame:
    """Return monthly fact counts, sales totals and dimension match counts for the last refresh."""

    def count_fact_rows(column: str, condition: Column) -> Column:
        predicate = (F.col("key_column") == column) & condition
        return F.zeroifnull(F.sum(F.when(predicate, F.col("fact_rows"))))

    match_counts = (
        count_fact_rows(key.column, F.col("known")).alias(
            key.dimension.replace("dim_", "with_")
        )
        for key in SALES_FOREIGN_KEYS
        if key.dimension != "dim_date"
    )
    by_month = warehouse.staging(SALES_KEY_USAGE).read().groupBy("year", "month")
    fact_count = count_fact_rows("datekey", F.lit(True)).alias("fact_rows")
    return by_month.agg(
        fact_count, F.sum("total_sales").alias("total_sales"), *match_counts
    )


def list_lake_facts(warehouse: Warehouse) -> DataFrame:
    """Union the temperature, sentiment and financial facts, adding dimension member names."""

    def select_fact(
        fact: LakeFact, measure_1: str, measure_2: str, *extra_cols: str
    ) -> DataFrame:
        dimension = STAR_TABLES[fact.dimension]
        joined = warehouse.read(fact.table).join(
            warehouse.read(fact.dimension), dimension.key
        )
        return joined.select(
            F.lit(fact.table).alias("fact_table"),
            "datekey",
            F.col(dimension.member).alias("member"),
            F.col(measure_1).cast("double").alias("measure_1"),
            F.col(measure_2).cast("double").alias("measure_2"),
            *extra_cols,
        )

    return union_all(
        [
            select_fact(TEMPERATURE, "avg_temperature_c", "avg_humidity_percent"),
            select_fact(
                SENTIMENT, "tweet_count", "avg_sentiment_score", "top_words_json"
            ),
            select_fact(FINANCIAL, "revenue", "net_profit"),
        ]
    )


def key_violations(warehouse: Warehouse) -> DataFrame:
    """Return all primary, unique and foreign key violations in the star schema; empty if valid."""

    def find_duplicates(table: str, column: str) -> DataFrame:
        return find_duplicate_keys(warehouse.read(table), [column]).select(
            *map(F.lit, ("repeated", table, column)),
            F.col(column).cast("string"),
            "row_count",
        )

    orphans = find_orphan_keys(warehouse.read, FOREIGN_KEYS).select(
        F.lit("unknown"),
        "fact_table",
        "key_column",
        F.col("key_value").cast("string"),
        "fact_rows",
    )
    unique_keys = [
        (name, c)
        for name, table in STAR_TABLES.items()
        for c in (table.key, table.member)
    ]
    violations = [
        orphans,
        *(find_duplicates(name, column) for name, column in unique_keys if column),
    ]
    columns = ("violation", "table_name", "key_column", "key_value", "row_count")
    return union_all(df.toDF(*columns) for df in violations)


def reject_counts(warehouse: Warehouse) -> DataFrame:
    """Count rejected rows or files by pipeline step and reason."""
    empty_df = warehouse.spark.sql("SELECT '' AS rejects, '' AS reason LIMIT 0")
    tables = {name: warehouse.rejects(name) for name in warehouse.names_in("rejects")}
    reasons = (
        table.read().select(F.lit(name).alias("rejects"), "reason")
        for name, table in tables.items()
        if table.exists()
    )
    row_count = F.count("*").alias("row_count")
    return union_all([empty_df, *reasons]).groupBy("rejects", "reason").agg(row_count)


def drill_across(
    orders: DataFrame, climate: DataFrame, scored_posts: DataFrame
) -> DataFrame:
    """Aggregate order totals, climate and scored posts to daily grain, then join them on date."""
    daily_sales = orders.groupBy(F.to_date("orderdate").alias("fulldate")).agg(
        F.count("*").alias("order_count"), F.sum("total_sales").alias("total_sales")
    )
    daily_climate = climate.groupBy(F.col("measurement_date").alias("fulldate")).agg(
        F.count("*").alias("zone_count"),
        F.max("avg_temperature_c").alias("max_zone_temperature_c"),
    )
    negative_count = F.count_if(F.col("sentiment_category") == "Negative")
    daily_sentiment = (
        scored_posts.where(F.col("date_processed").isNotNull())
        .groupBy(F.col("date_processed").alias("fulldate"))
        .agg(
            F.count("*").alias("tweet_count"),
            (negative_count / F.count("*")).alias("negative_share"),
        )
    )
    joined = daily_sales.join(daily_climate, "fulldate", "full").join(
        daily_sentiment, "fulldate", "full"
    )
    return joined.fillna(0, ["order_count", "zone_count", "tweet_count"])
