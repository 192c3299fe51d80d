"""Sales facts from separate streams of order lines and order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.sales import ReadTable, build_sales_facts, override_tables
from spokehouse.session import materialize, run_concurrently
from spokehouse.sources.tables import Table
from spokehouse.streaming.batches import start_stream
from spokehouse.warehouse import Warehouse

ORDERS_PER_RANGE = 1 << 18
NUM_ORDER_PARTITIONS = 1024

_LINES_SCHEMA = """
    salesorderid bigint, salesorderdetailid bigint, productid bigint, orderqty smallint,
    unitprice decimal(19,4), unitpricediscount decimal(19,4), is_line boolean, part int"""

_HEADERS_SCHEMA = """
    salesorderid bigint, orderdate timestamp_ntz, customerid bigint, salespersonid bigint,
    part int"""

_LINE_FACTS_SCHEMA = """
    salesorderid bigint, salesorderdetailid bigint, productid bigint, customerid bigint,
    storeid bigint, vendorid bigint, employeeid bigint, datekey int, qtyproduct int,
    unitprice decimal(19,4), unitpricedisc decimal(19,4), totalpenjualan decimal(38,4)"""


def line_facts(warehouse: Warehouse) -> Table:
    """Return the table of streamed sales facts, including their order and order line IDs."""
    return warehouse.running("line_facts", _LINE_FACTS_SCHEMA)


def waiting_lines(warehouse: Warehouse) -> DataFrame:
    """Return the pending order lines whose header has not arrived yet."""
    return (
        _pending_lines_table(warehouse).read().where("is_line").drop("is_line", "part")
    )


def _pending_lines_table(warehouse: Warehouse) -> Table:
    return warehouse.running("waiting_lines", _LINES_SCHEMA, partition_by=["part"])


def stream_sales(
    warehouse: Warehouse,
    lines: DataFrame,
    headers: DataFrame,
    read: ReadTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Append facts to :func:`line_facts` once both an order line and its header have arrived.

    ``read`` provides the customer and product vendor tables. A stream-stream join would keep every
    line in executor state indefinitely; here a line is retained only until it is matched. Headers
    and pending lines are partitioned by order ID range, and a batch reads only affected partitions.
    """
    pending_table = _pending_lines_table(warehouse)
    headers_table = warehouse.running(
        "order_headers", _HEADERS_SCHEMA, partition_by=["part"]
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        # Every use of ``batch_df`` rescans all columns of both streams' source files.
        new_lines_df, new_headers_df = (
            batch_df.dropna(subset=record_type).select(f"{record_type}.*")
            for record_type in ("line", "header")
        )
        keys_df = batch_df.selectExpr(
            "line.salesorderid", "nvl(line.part, header.part) AS part"
        )
        keys_df = materialize(keys_df.distinct())
        agg_exprs = F.collect_set("part"), F.min("salesorderid"), F.max("salesorderid")
        partitions, min_id, max_id = keys_df.agg(*agg_exprs).first()
        # Pending lines have no match among stored headers, so only look up the new lines' orders.
        prior_headers_df = _lookup_order_headers(
            keys_df, headers_table.read_before(batch, partitions), min_id, max_id
        )
        new_headers_df = new_headers_df.withColumn("is_new", F.lit(True))
        known_headers_df = materialize(
            prior_headers_df.unionByName(new_headers_df, allowMissingColumns=True)
        )
        candidate_lines_df = (
            pending_table.read_before(batch, partitions)
            .where("is_line")
            .unionByName(new_lines_df)
        )
        read_table = override_tables(
            read,
            raw_salesorderdetail=candidate_lines_df,
            raw_salesorderheader=known_headers_df,
        )
        unmatched_df = materialize(
            _get_unmatched_order_lines(candidate_lines_df, known_headers_df)
        )
        rejects_df = unmatched_df.where("not dated").drop("is_line", "part", "dated")
        rejects_df = rejects_df.withColumn("reason", F.lit("no_order_date"))
        # A placeholder row ensures a partition is overwritten even if no pending lines remain.
        placeholders_df = keys_df.select("part").distinct()
        pending_df = unmatched_df.where(F.isnull("dated")).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        run_concurrently(
            warehouse.spark,
            lambda: line_facts(warehouse).append_small(
                build_sales_facts(read_table), batch
            ),
            lambda: pending_table.patch(pending_df.hint("rebalance", "part"), batch),
            lambda: headers_table.append_small(
                known_headers_df.where("is_new").hint("rebalance", "part"), batch
            ),
            lambda: warehouse.rejects("streamed_lines").append_small(rejects_df, batch),
        )

    def wrap_in_struct(df: DataFrame, record_type: str, table: Table) -> DataFrame:
        partition_col = F.expr(
            f"int(pmod(nvl(salesorderid, 0) div {ORDERS_PER_RANGE}, {NUM_ORDER_PARTITIONS}))"
        )
        tagged_df = df.withColumns({"is_line": F.lit(True), "part": partition_col})
        return tagged_df.select(F.struct(*table.schema.names).alias(record_type))

    combined_df = wrap_in_struct(lines, "line", pending_table).unionByName(
        wrap_in_struct(headers, "header", headers_table), allowMissingColumns=True
    )
    return start_stream(warehouse, "sales", combined_df, process_batch, interval)


def _lookup_order_headers(
    keys_df: DataFrame, history_df: DataFrame, min_id: int | None, max_id: int | None
) -> DataFrame:
    """Look up stored headers for the given keys, skipping row groups outside their ID range."""
    order_ids_df = broadcast_if_small(keys_df.select("salesorderid").dropna())
    in_range_df = history_df.where(F.col("salesorderid").between(min_id, max_id))
    return in_range_df.join(order_ids_df, "salesorderid", "left_semi")


def _get_unmatched_order_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return lines whose header has no date (``dated`` is false) or is missing (``dated`` is null)."""
    orders_df = headers.select(
        "salesorderid", F.col("orderdate").isNotNull().alias("dated")
    )
    # Deduplicate headers with no order date so that their lines are rejected only once.
    orders_df = orders_df.where("dated").union(orders_df.where("not dated").distinct())
    return lines.join(orders_df, "salesorderid", "left").where("dated IS NOT TRUE")
