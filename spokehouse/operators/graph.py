"""Connected components and PageRank, implemented with iterative joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import materialize, stored

EDGES_PER_SHARD = 1_000_000

_MIN_EDGES_PER_TASK = 50_000
_CHECKPOINT_INTERVAL = 5


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_SHARD
) -> DataFrame:
    """Map each integer ``node`` to its ``root``, the smallest node in its connected component.

    Roots have no row of their own. Uses the large-star/small-star algorithm (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), whose iteration count is logarithmic
    in the length of the longest path.
    """
    edges_df = edges_df.toDF("node", "root")
    while True:
        edges_df = stored(edges_df.distinct(), "links")
        num_partitions = edges_df.count() // edges_per_task + 1
        edges_df = stored(
            _contract_local_components(
                edges_df.coalesce(num_partitions), edges_per_task
            ),
            "links",
        )
        if num_partitions == 1:
            return edges_df
        if _is_star_forest(edges_df):
            return edges_df.distinct()
        edges_df = _small_star(materialize(_large_star(edges_df)))


def _contract_local_components(edges_df: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each chunk of about ``chunk_size`` edges into stars, like a map-side combine."""

    def contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in table], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            endpoints = roots[endpoints]
        is_non_root = nodes[roots] != nodes
        return pa.record_batch(
            [nodes[is_non_root], nodes[roots[is_non_root]]], schema=table.schema
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= chunk_size:
                yield contract_to_stars(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield contract_to_stars(buffer)

    return edges_df.mapInArrow(contract_partition, edges_df.schema)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node points to a single root and no root points to another node."""
    root_self_loops_df = edges_df.select(F.col("root").alias("node"), "root")
    edges_by_node = edges_df.unionByName(root_self_loops_df).groupBy("node")
    return (
        edges_by_node.agg((F.min("root") != F.max("root")).alias("torn"))
        .where("torn")
        .isEmpty()
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    return edges_df.join(broadcast_if_small(min_neighbours_df), "node")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    bidirectional_df = edges_df.union(edges_df.select("root", "node"))
    larger_neighbours_df = _with_min_neighbour(bidirectional_df).where(
        F.col("root") > F.col("node")
    )
    return (
        larger_neighbours_df.select("root", F.least("node", "least"))
        .toDF("node", "root")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired_df = _with_min_neighbour(edges_df).select(
        F.explode(F.array("node", "root")), "least"
    )
    return rewired_df.toDF("node", "root").where(F.col("node") != F.col("root"))


def page_rank(
    edges_df: DataFrame,
    steps: int,
    damping: float = 0.85,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank over undirected edges, each given once as two nodes and a weight.

    Returns each ``node`` with its degree (``neighbours``), total ``link_weight`` and ``score``.
    Edges are partitioned once and cached, so each iteration only transfers scores.

    With at most ``links_per_shard`` nodes, scores are broadcast and edges are partitioned by
    destination, so iterations need no shuffle. Otherwise, edges are partitioned by source, with
    high-degree nodes salted across several shards, and each score is sent only to its own shards.
    """
    edges_df = materialize(edges_df.toDF("node", "neighbour", "weight"))
    edges_df = edges_df.union(edges_df.select("neighbour", "node", "weight"))
    nodes_df = edges_df.groupBy("node").agg(
        F.count("*").alias("neighbours"),
        F.sum("weight").alias("link_weight"),
        F.ceil(F.count("*") / links_per_shard).alias("shards"),
    )
    nodes_df = materialize(nodes_df.withColumn("id", F.monotonically_increasing_id()))
    num_nodes, num_edges = (
        n or 1 for n in nodes_df.agg(F.count("*"), F.sum("neighbours")).first()
    )
    use_broadcast = num_nodes <= links_per_shard
    partition_cols = ["to_id"] if use_broadcast else ["id", "shard"]
    # Spark doesn't resize cached partitions, and every iteration runs one task per partition.
    parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_edges // links_per_shard,
        min(parallelism, num_edges // _MIN_EDGES_PER_TASK),
        1,
    )
    transitions_df = (
        materialize(_transition_probabilities(edges_df, nodes_df))
        .repartition(num_partitions, *partition_cols)
        .persist()
    )

    def join_source_scores(scores_df: DataFrame) -> DataFrame:
        if use_broadcast:
            return transitions_df.join(F.broadcast(scores_df), "id")
        replicated_df = scores_df.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
        return transitions_df.join(
            replicated_df.repartition(num_partitions, *partition_cols).hint(
                "shuffle_hash"
            ),
            partition_cols,
        )

    updated_score = (1 - damping) / num_nodes + damping * F.sum(
        F.col("score") * F.col("share")
    )
    agg_exprs = (updated_score.alias("score"), F.max("to_shards").alias("shards"))
    scores_df = nodes_df.select("id", "shards", F.lit(1 / num_nodes).alias("score"))
    try:
        for step in range(1, steps + 1):
            scores_df = (
                join_source_scores(scores_df)
                .groupBy(F.col("to_id").alias("id"))
                .agg(*agg_exprs)
            )
            if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
                scores_df = materialize(scores_df)
    finally:
        transitions_df.unpersist()
    return nodes_df.join(scores_df, "id").select(
        "node", "neighbours", "link_weight", "score"
    )


def _transition_probabilities(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return each edge with its node IDs, shard and transition probability (``share``)."""
    destinations_df = nodes_df.select("node", "id", "shards").toDF(
        "neighbour", "to_id", "to_shards"
    )
    return (
        edges_df.join(nodes_df.hint("shuffle_hash"), "node")
        .join(destinations_df.hint("shuffle_hash"), "neighbour")
        .select(
            "id",
            F.pmod(F.xxhash64("to_id"), "shards").alias("shard"),
            "to_id",
            "to_shards",
            (F.col("weight") / F.col("link_weight")).alias("share"),
        )
    )
