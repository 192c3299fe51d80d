"""Tests for column expressions, using fixed examples and randomly generated input."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokehouse.functions import amounts, dates, means, paths, text, words
from spokehouse.functions.expressions import inline_lookup
from spokehouse.functions.sentiment import sentiment_category
from spokehouse.operators.lexicon import Lexicon
from spokehouse.schemas import SOURCE_TABLES
from tests import brute_force
from tests.helpers import assert_rows_equal, evaluate, collect_rows


def check(spark, function, cases, value_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, value_type))) == cases


def generate_random_texts(fragments, num_texts=1500, longest=30):
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest)))
        for _ in range(num_texts)
    ]


def test_parse_time_is_strict(spark):
    cases = {
        "2023-03-12 2:30:00": datetime(2023, 3, 12, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2023-02-29 01:00:00": None,
        "2023-1-05 01:00:00": None,
        "2023-01-05 01:00": None,
        "2023-01-05 01:00:00.5": None,
        "2023-01-05 01:00:00Z": None,
        "0000-01-05 01:00:00": None,
        "2023-01-05": None,
        None: None,
    }
    check(spark, dates.parse_time, cases)


def test_leading_time_requires_two_digit_hour_and_dash(spark):
    cases = {
        "2023-01-05 01:00:00 - hi": datetime(2023, 1, 5, 1),
        "2023-01-05 1:00:00 - hi": None,
        " 2023-01-05 01:00:00 - hi": None,
        "2023-01-05 01:00:00 hi": None,
    }
    check(spark, dates.leading_time, cases)


def test_clock_seconds_ignore_daylight_saving(spark):
    times = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 30),
        datetime(1, 1, 1),
    ]
    seconds = {
        time: int((time - datetime(1970, 1, 1)).total_seconds()) for time in times
    }
    check(spark, dates.clock_seconds, seconds, "timestamp_ntz")
    check(
        spark,
        dates.from_clock_seconds,
        {s: time for time, s in seconds.items()},
        "bigint",
    )


def test_calendar_helpers(spark):
    check(spark, dates.date_key, {date(2023, 1, 9): 20230109, None: None}, "date")
    week_starts = {
        date(2023, 1, 1): date(2022, 12, 26),
        date(2023, 1, 2): date(2023, 1, 2),
    }
    check(spark, dates.week_start, week_starts, "date")
    check(
        spark,
        dates.year_start,
        {0: None, 1: date(1, 1, 1), 2030: date(2030, 1, 1)},
        "int",
    )


def test_line_total_treats_discount_as_amount_per_unit(spark):
    def compute_total(quantity):
        return amounts.line_total(
            quantity, F.lit(Decimal("10.00")), F.lit(Decimal("0.25"))
        )

    check(
        spark,
        compute_total,
        {3: Decimal("29.25"), -1: Decimal("-9.75"), None: None},
        "smallint",
    )


def test_parses_integers_with_thousands_separators(spark):
    cases = {
        "1,250,000": 1250000,
        "007,": 7,
        ",": None,
        "9,223,372,036,854,775,808": None,
    }
    check(spark, amounts.grouped_integer, cases)


def test_scaled_amounts_are_exact(spark):
    def parse_amount(amount):
        return amounts.parse_scaled_amount(
            F.split(amount, " ")[0], F.split(amount, " ")[1]
        )

    cases = {
        "8,2 Juta": 8_200_000,
        "1.2 Triliun": 12_000_000_000_000,
        "2.250,5 MILIAR": 2_250_500_000_000,
        "0,1234569 juta": 123_456,
        ",5 Juta": 500_000,
        "5, Juta": 5_000_000,
        "1,2,3 Juta": None,
        "., Juta": None,
        "9.999.999 Triliun": None,
        "5 Ribu": None,
    }
    check(spark, parse_amount, cases)


def test_normalize_label_trims_unicode_whitespace_and_capitalizes(spark):
    cases = {
        "\u00a0NOT  SURE\t": "Not  sure",
        "éH": "Éh",
        "x": "X",
        "\u2003": None,
        None: None,
    }
    check(spark, text.normalize_label, cases)


def test_contains_any_matches_keywords_literally(spark):
    cases = {"A+B (x).txt": True, "aab x": False, "CAFÉ": True}
    check(spark, lambda name: text.contains_any(name, ["a+b (X)", "Café"]), cases)
    check(spark, lambda name: text.contains_any(name, []), {"anything": False})


def test_prefix_is_added_only_when_missing(spark):
    cases = {"North": "Competitor North", "Old COMPETITORS": "Old COMPETITORS"}
    check(spark, lambda name: text.ensure_prefix(name, "Competitor"), cases)


def test_path_helpers(spark):
    check(
        spark, paths.stem, {"a.b.CSV": "a.b", "README": "README", ".csv": "", "a.": "a"}
    )
    check(spark, paths.extension, {"a.b.CSV": "csv", "README": "readme", "a.": ""})
    first, second, no_extension = evaluate(
        spark, paths.unique_name, ["a/x.CSV", "b/x.CSV", "a.b/x"]
    )
    assert first != second
    assert first.startswith("x_") and first.endswith(".CSV")
    assert "." not in no_extension


def test_inline_lookup_finds_every_key(spark):
    entries = {f'wört "{i}"': i / 7 for i in range(500)}
    check(
        spark, inline_lookup(entries, "double"), {**entries, "other": None, None: None}
    )
    check(spark, inline_lookup({}, "double"), {"other": None})


def test_tokenizes_example_texts(spark):
    cases = {
        "#CampKit service... Didn't they've": ["campkit", "service", "did", "they"],
        "Wouldn’t": ["wouldn"],
        "rock-solid 40km Can't ab1": [],
        "one--two -three- four_five": ["one", "two", "three", "four", "five"],
    }
    check(spark, words.words, cases)


def test_top_words_match_reference_implementation(spark):
    fragments = [*"    --1'’!", "n't", "Bell", "öl", "𝐀", "自転車", "ΟΔΟΣ ", "İ"]
    texts = generate_random_texts(
        fragments + [f" {letter * 3} " for letter in "abcdefghijklmnop"], longest=60
    )
    actual = evaluate(spark, words.top_words, texts)
    assert [list(map(tuple, entries)) for entries in actual] == list(
        map(brute_force.top_words, texts)
    )


def test_word_list_encoding_round_trips(spark):
    word_lists = [
        [],
        [("straße", 12), ("自転車", 1)],
        [(f"w{'x' * n}", n) for n in range(900)],
        None,
    ]
    encoded = evaluate(
        spark,
        words.encode_word_list,
        word_lists,
        "array<struct<word string, count long>>",
    )
    assert encoded == [
        None if entries is None else repr(entries) for entries in word_lists
    ]
    assert evaluate(spark, words.decode_word_list, encoded) == word_lists


def test_malformed_word_lists_decode_to_null(spark):
    # Deliberately malformed values.
    malformed = [
        "[('a', 1), ('b', 2)",
        "[",
        "",
        "[('a', -1)]",
        "[('a', 1)] + 1",
        "__import__('os')",
    ]
    check(spark, words.decode_word_list, dict.fromkeys(malformed))


@pytest.mark.parametrize("max_inline_words", [100, 2], ids=["inline", "joined"])
def test_sentiment_scores_match_reference_implementation(spark, max_inline_words):
    entries = {
        "good": (0.7, None),
        "böse": (-0.9, None),
        "flat": (0.0, None),
        "very": (None, 1.3),
        "wildly": (0.1, 2.0),
        "never": (-0.2, None),
    }
    fragments = [f"{word} " for word in [*entries, "GOOD", "not", "no", "bike"]] + [
        *"!!,7"
    ]
    texts = [
        *generate_random_texts(fragments),
        "flat" + "!" * 5000,
        "good" + "!" * 5000,
    ]
    lexicon_rows = [(word, *values) for word, values in entries.items()]
    lexicon = Lexicon(
        spark.createDataFrame(lexicon_rows, SOURCE_TABLES["sentiment_lexicon"]),
        max_inline_words,
    )
    scored_df = lexicon.score(spark.createDataFrame(zip(texts), "tweet_text string"))
    scores = [brute_force.score(post, entries) for post in texts]
    assert_rows_equal(scored_df, zip(texts, scores, map(brute_force.category, scores)))


def test_sentiment_thresholds_are_neutral_despite_floating_point_error(spark):
    cases = {
        0.1 + 1e-12: "Neutral",
        -0.1: "Neutral",
        0.100001: "Positive",
        -0.2: "Negative",
    }
    check(spark, sentiment_category, cases, "double")


def test_means_are_exact_after_merging_partial_aggregates(spark):
    rng = random.Random(3)
    groups = [
        [22.1, 21.5, 24.2, 21.9],
        [23.3, 20.8, 22.4, 23.0],
        [1.015],
        [-20.12, -20.13],
        [20.12, 20.13, 20.125000000001],
        [123456.785, math.nan, math.inf, None],
        [3.4e38, 1.0],
        [1000000064.48, 1000000027.91],
        [1e20, -1e20, 0.01, 0.05],
        *([round(rng.uniform(-1e12, 1e12), 2) for _ in range(2)] for _ in range(500)),
        [math.nan, None],
        *(
            [round(rng.uniform(-30, 30), rng.randrange(5)) for _ in range(1 + i % 4)]
            for i in range(2000)
        ),
    ]
    rows = [
        (key, i % 2, v)
        for key, values in enumerate(groups)
        for i, v in enumerate(values)
    ]
    grouped = spark.createDataFrame(rows, "key int, half int, value double").groupBy(
        "key", "half"
    )
    totals_df = grouped.agg(means.total(F.col("value")).alias("total"))
    means_df = totals_df.groupBy("key").agg(
        means.rounded_mean(means.merge_totals(F.col("total")))
    )
    assert dict(collect_rows(means_df)) == dict(
        enumerate(map(brute_force.exact_mean, groups))
    )
