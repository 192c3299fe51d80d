"""Tests for operators that must handle skewed keys."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from spokehouse.analytics import social
from spokehouse.analytics.baskets import compute_product_pairs
from spokehouse.operators.graph import connected_components, page_rank
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.numbering import number_rows, rank_rows
from spokehouse.queries import inputs, sales, social_sql
from spokehouse.queries.social import keyword_rank
from tests import brute_force
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    session_settings,
    read_source_rows,
)


@pytest.fixture
def large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield spark


@pytest.fixture
def lopsided():
    rng = random.Random(2)
    teams = rng.choices(["hot", None, "a", "z"], [10, 5, 1, 1], k=600)
    return [(team, rng.choice([5, 5, 5, n % 9]), n) for n, team in enumerate(teams)]


def test_rows_are_numbered_across_partitions(large, lopsided):
    df = large.createDataFrame(lopsided, "team string, points int, id int")
    expected_by_team = [
        (*row, sum(other[0] == row[0] and other[1:] <= row[1:] for other in lopsided))
        for row in lopsided
    ]
    assert_rows_equal(
        number_rows(df, "n", ["points", "id"], ["team"]), expected_by_team
    )
    assert_rows_equal(
        number_rows(df, "n", ["id"]), [(*row, row[2] + 1) for row in lopsided]
    )


def test_ties_get_same_rank_across_partitions(large, lopsided):
    df = large.createDataFrame(lopsided, "team string, points int, id int")
    expected = [
        (*row, 1 + sum(other[0] == row[0] and other[1] > row[1] for other in lopsided))
        for row in lopsided
    ]
    assert_rows_equal(rank_rows(df, "rank", "points", ["team"]), expected)


@pytest.mark.parametrize(("name", "broadcast"), [("short", True), ("long" * 20, False)])
def test_lookup_table_is_broadcast_only_when_small(large, name, broadcast):
    lookup_df = large.createDataFrame([(1, name), (2, None)], "id bigint, name string")
    joined_df = large.range(10).join(broadcast_if_small(lookup_df, max_bytes=200), "id")
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
    assert_rows_equal(joined_df, [(1, name), (2, None)])


def test_connected_components_handles_long_chains_and_hubs(large):
    rng = random.Random(4)
    nodes = rng.sample(range(-1000, 1000), 700)
    edges = [
        *pairwise(nodes[:200]),
        *((nodes[200], spoke) for spoke in nodes[200:400]),
        *(rng.sample(nodes[400:], 2) for _ in range(200)),
    ]
    with session_settings(large, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        components_df = connected_components(
            large.createDataFrame(edges, "a bigint, b bigint"), 20
        )
    expected = brute_force.components(edges).items()
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected if node != root]
    )
    # A size estimate that compounds across iterations would stall query planning for longer chains.
    assert (
        int(components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        < 1_000_000
    )


def test_accounts_are_grouped_by_shared_person_or_store(spark, data_dir):
    accounts = read_source_rows(data_dir, "raw_customer")
    order_counts = Counter(
        order["customerid"]
        for order in read_source_rows(data_dir, "raw_salesorderheader")
    )
    edges = [
        (a["customerid"], b["customerid"])
        for a in accounts
        for b in accounts
        if any(
            a[k] is not None and a[k] == b[k]
            for k in ("customerid", "personid", "storeid")
        )
    ]
    components = brute_force.components(edges)
    expected = []
    for account, root in components.items():
        members = [other for other in components if components[other] == root]
        expected.append(
            (account, root, len(members), sum(order_counts[other] for other in members))
        )
    assert_rows_equal(sales.customer_account_groups(spark, data_dir), expected)


def test_page_rank_matches_reference_when_hubs_are_sharded(large):
    weights = {("hub", f"n{n}"): 1 + n % 3 for n in range(40)} | {
        ("n1", "n2"): 5,
        ("x", "y"): 1,
    }
    edges_df = large.createDataFrame(
        [(*pair, weight) for pair, weight in weights.items()]
    )
    assert_rows_equal(
        page_rank(edges_df, 6, links_per_shard=7), brute_force.page_rank(weights, 6)
    )


def test_keyword_rank_matches_page_rank_of_cooccurrence_graph(spark, data_dir):
    weights = Counter()
    for post in read_source_rows(data_dir, "social_posts"):
        top_words = sorted(
            word for word, _ in brute_force.top_words(post["tweet_text"] or "")
        )
        weights.update(combinations(top_words, 2))
    assert_rows_equal(keyword_rank(spark, data_dir), brute_force.page_rank(weights, 20))


def test_product_pairs_are_exact_when_baskets_span_multiple_blocks(large):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(150), size)) for size in (120, 60, 45, 9, 8, 3, 2, 1)
    ]
    items = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    order_counts = Counter(product for _, product in items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            order_counts[a],
            order_counts[b],
            count * len(baskets) / (order_counts[a] * order_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    items_df = large.createDataFrame(items, "salesorderid bigint, productid bigint")
    assert_rows_equal(compute_product_pairs(items_df, items_per_block=8), expected)


def test_product_mentions_match_sql_when_catalogue_is_too_large_to_inline(
    spark, data_dir, duck
):
    posts_df = inputs.posts(spark, data_dir)
    lexicon = inputs.lexicon(spark, data_dir)
    read_table = inputs.order_tables(spark, data_dir)
    mentions_df = social.count_product_mentions(
        posts_df, lexicon, read_table, max_inline_openings=3
    )
    assert_matches_sql(mentions_df, duck, social_sql.PRODUCT_MENTIONS)
