"""Market basket analysis: products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import materialize

MIN_SHARED_ORDERS = 2
ITEMS_PER_BLOCK = 256


def compute_product_pairs(
    items: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Compute support and lift for product pairs that co-occur in at least two orders.

    ``items`` must be unique on (``salesorderid``, ``productid``). Counts are exact for any basket
    size, and three optimizations limit the cost of large baskets. Products that appear in only one
    order are pruned. The largest basket is excluded from pair generation, since any qualifying
    pair also occurs in another basket; pairs it contains are incremented by one afterwards. All
    other baskets are processed in blocks of bounded size.
    """
    items = materialize(items)
    sizes = items.groupBy("salesorderid").agg(F.count("*").alias("size"))
    basket_count, largest_id = sizes.agg(
        F.count("*"), F.max_by("salesorderid", "size")
    ).first()
    in_largest = F.col("salesorderid") == F.lit(largest_id)

    support = items.groupBy("productid").agg(
        F.count("*").alias("orders"), F.bool_or(in_largest).alias("in_largest")
    )
    frequent_products = broadcast_if_small(
        support.where(F.col("orders") >= MIN_SHARED_ORDERS)
    )
    oversized_baskets = broadcast_if_small(sizes.where(F.col("size") > items_per_block))
    candidates = (
        items.where(~in_largest)
        .join(frequent_products, "productid")
        .join(oversized_baskets, "salesorderid", "left")
        .select(
            "salesorderid",
            F.struct("productid", "orders", "in_largest").alias("item"),
            F.coalesce(F.ceil(F.col("size") / items_per_block), F.lit(1)).alias(
                "blocks"
            ),
        )
    )

    a = F.least("left", "right")
    b = F.greatest("left", "right")
    pair_counts = (
        _generate_item_pairs(candidates)
        .groupBy(
            a["productid"].alias("product_a"),
            b["productid"].alias("product_b"),
            a["orders"].alias("orders_a"),
            b["orders"].alias("orders_b"),
            (a["in_largest"] & b["in_largest"]).cast("int").alias("in_largest"),
        )
        .count()
    )
    pair_orders = F.col("count") + F.col("in_largest")
    lift = (
        pair_orders
        * float(basket_count)
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return pair_counts.where(pair_orders >= MIN_SHARED_ORDERS).select(
        "product_a",
        "product_b",
        pair_orders.alias("pair_orders"),
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def _generate_item_pairs(candidates: DataFrame) -> DataFrame:
    """Generate each item pair in a basket exactly once, with at most two blocks per group."""
    block, other = F.col("own"), F.col("other")
    block_pairs = (
        candidates.withColumn("own", F.pmod(F.xxhash64("item.productid"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy(
            "salesorderid",
            F.least(block, other).alias("i"),
            F.greatest(block, other).alias("j"),
        )
        .agg(
            F.collect_list(F.when(block <= other, F.col("item"))).alias("lefts"),
            F.collect_list(F.when(block >= other, F.col("item"))).alias("rights"),
        )
    )
    return (
        block_pairs.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .where(
            (F.col("i") != F.col("j"))
            | (F.col("left.productid") < F.col("right.productid"))
        )
    )
