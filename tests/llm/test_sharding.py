"""Test hash ring load balancing, key colocation and data movement when a shard is added."""

from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spokehouse.llm.sharding import Ring, assign_shards, write_shards
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    session_settings,
)


def make_doc_ids(spark, count):
    return spark.range(count, numPartitions=4).toDF("doc_id")


def loads(rows):
    """Return the row count per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return Counter({shard: len(slots) for shard, slots in slots_by_shard.items()})


@pytest.mark.parametrize("count", [1, 6, 5003])
def test_shard_sizes_differ_by_at_most_one(spark, count):
    row_counts = loads(
        assign_shards(make_doc_ids(spark, count), Ring(7), rows_per_cell=2).collect()
    )
    sizes = [row_counts[shard] for shard in range(7)]
    assert sum(sizes) == count and max(sizes) - min(sizes) <= 1


def test_clockwise_probing_skips_only_full_shards(spark):
    ring = Ring(9, points_per_shard=3, slack=0.1)
    docs = make_doc_ids(spark, 2000).withColumn("position", F.xxhash64("doc_id"))
    rows = assign_shards(docs, ring).collect()
    points = ring.points()
    row_counts = loads(rows)
    skipped = 0
    assert max(row_counts.values()) == 245
    for row in rows:
        index = bisect_left(points, (row.position,))
        while (shard := points[index % len(points)][1]) != row.shard:
            assert row_counts[shard] == 245
            index, skipped = index + 1, skipped + 1
    assert skipped


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.15), (0.25, 0.06)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        set(
            collect_rows(
                assign_shards(make_doc_ids(spark, 20_000), Ring(n, slack=slack)).drop(
                    "slot"
                )
            )
        )
        for n in (20, 21)
    )
    assert len(after - before) < most_moved * 20_000


def test_colocates_groups_and_splits_hot_key(spark):
    group = F.expr(
        "CASE WHEN doc_id % 3 = 0 THEN NULL WHEN doc_id < 900 THEN -(doc_id div 9) - 1 "
        "ELSE doc_id END"
    )
    docs = make_doc_ids(spark, 6000).withColumn("group", group)
    sharded = assign_shards(docs, Ring(10), key="group")
    assert set(loads(sharded.collect()).values()) == {600}
    split_groups = (
        sharded.groupBy("group")
        .agg(F.count_distinct("shard").alias("n"))
        .where("n > 1")
    )
    assert_rows_equal(split_groups, [(None, 10)])
    assert_rows_equal(
        assign_shards(docs.repartition(5), Ring(10), key="group"), sharded.collect()
    )
    assert "Python" not in get_executed_plan(sharded)


def test_duplicate_rows_get_unique_slots_and_are_written_in_order(spark, tmp_path):
    docs = spark.createDataFrame([(None,), (1,), (2,)] * 20, "doc_id bigint")
    write_shards(assign_shards(docs, Ring(4)), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert list(loads(written.collect()).values()) == [15] * 4
    assert [row.slot for row in written.where("shard = 2").collect()] == list(range(15))


@pytest.mark.parametrize("shards", [1, 10])
def test_hot_key_ranking_is_distributed_across_tasks(spark, shards):
    docs = make_doc_ids(spark, 6000).selectExpr(
        "if(doc_id % 3 = 0, NULL, doc_id) AS doc_id"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        sharded = assign_shards(docs, Ring(shards), rows_per_cell=50)
        rows = sharded.withColumn("task", F.spark_partition_id()).collect()
    assert list(loads(rows).values()) == [6000 // shards] * shards
    assert max(Counter(row.task for row in rows if row.doc_id is None).values()) < 1000
