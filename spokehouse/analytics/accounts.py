"""Buying groups: customer accounts that are linked through shared persons or stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.graph import connected_components
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.sales import ReadTable
from spokehouse.session import materialize


def build_account_groups(read: ReadTable) -> DataFrame:
    """Return each account with its group's lowest account id, account count and order count.

    To avoid generating account pairs, connected components runs on a much smaller graph of stores.
    Each edge links a store to the lowest-id store of a person who has an account there.
    """
    accounts = read("raw_customer").select("customerid", "personid", "storeid")
    by_person = accounts.where(F.col("personid").isNotNull()).groupBy("personid")
    first_stores = broadcast_if_small(
        by_person.agg(F.min("storeid").alias("first_store"))
    )
    accounts = accounts.join(first_stores, "personid", "left")
    store_components = connected_components(
        accounts.where(F.col("storeid") != F.col("first_store")).select(
            "storeid", "first_store"
        )
    )

    # Group by store component, falling back to the person and then to the account itself.
    group_key = F.struct(
        F.col("node").isNotNull().alias("has_store"),
        F.coalesce("node", "personid").isNotNull().alias("is_linked"),
        F.coalesce("root", "node", "personid", "customerid").alias("id"),
    )
    order_counts = read("raw_salesorderheader").groupBy("customerid").count()
    members = materialize(
        accounts.withColumn("node", F.coalesce("first_store", "storeid"))
        .join(store_components, "node", "left")
        .join(order_counts, "customerid", "left")
        .select("customerid", "count", group_key.alias("anchor"))
    )
    groups = members.groupBy("anchor").agg(
        F.min("customerid").alias("group_id"),
        F.count("*").alias("group_accounts"),
        F.zeroifnull(F.sum("count")).alias("group_orders"),
    )
    return members.join(broadcast_if_small(groups), "anchor").drop("anchor", "count")
