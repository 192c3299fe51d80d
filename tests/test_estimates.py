"""Test that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

from spokehouse.analytics.social import find_frequent_words
from spokehouse.queries import (
    sales,
    sales_sql,
    sensors,
    sensors_sql,
    social,
    social_sql,
)
from tests.helpers import collect_rows


def test_approx_quantiles_are_within_rank_error(spark, data_dir, duck):
    exact = dict(duck.sql(sensors_sql.SORTED_TEMPERATURES).fetchall())
    estimates = collect_rows(sensors.approx_zone_temperature_quantiles(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(exact)
    for zone, count, minimum, *quantiles, maximum in estimates:
        values = exact[zone]
        assert (count, minimum, maximum) == (len(values), values[0], values[-1])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_approx_buyer_counts_are_within_five_percent(spark, data_dir, duck):
    exact = {row[:3]: row[3] for row in duck.sql(sales_sql.EXACT_BUYERS).fetchall()}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(sales.approx_product_buyers(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - buyers) <= 0.05 * buyers for key, buyers in exact.items()
    )


def assert_heavy_hitters(estimates, exact, min_support):
    total = sum(exact.values())
    frequent_words = {
        word for word, count in exact.items() if count >= min_support * total
    }
    assert frequent_words <= {row[0] for row in estimates}
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert exact[word] >= min_support / 2 * total
        assert abs(estimate - exact[word]) <= min_support / 4 * total


def test_approx_frequent_words_include_all_heavy_hitters(spark, data_dir, duck):
    exact = dict(duck.sql(social_sql.EXACT_WORD_COUNTS).fetchall())
    assert_heavy_hitters(
        collect_rows(social.approx_frequent_words(spark, data_dir)), exact, 0.001
    )


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    rare_words = map("".join, product("abcdefghijklmn", repeat=4))
    texts = [
        f"{word} {'often' if n % 40 == 0 else 'x' * (3 + n % 150)}"
        for n, word in enumerate(rare_words)
    ]
    posts = spark.createDataFrame(zip(texts), "tweet_text string")
    estimates = collect_rows(find_frequent_words(posts, share=0.01))
    assert [row[0] for row in estimates] == ["often"]
    assert_heavy_hitters(estimates, Counter(" ".join(texts).split()), 0.01)
