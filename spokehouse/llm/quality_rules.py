"""Line-level quality filtering: remove lines that fail a rule, then keep or drop each document.

All rules are row-level column expressions, so they need no shuffle and no Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.expressions import let
from spokehouse.llm.frames import WORD_PATTERN, wrap_rows, split_words

# A line that consists only of one of these labels is a link or button.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "read more",
    "skip to content",
    "log in",
    "sign in",
    "sign up",
    "share",
    "print",
    "contact us",
    "about us",
)
# A short line that contains one of these phrases is a legal or technical notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "lorem ipsum",
    "licensed under",
    "spdx-license-identifier",
    "our newsletter",
)

RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 8

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SEPARATOR_PATTERN = r"\|| [>›•·] "
_NOISE_PATTERN = rf"{_SYMBOL_PATTERN}|([!?])(?=\1)|(?<=([!?]))\2"
_SEPARATOR_OR_NOISE_CHAR_PATTERN = "[#*$%&|<>›•·!?]"
_REPEATED_WORD_PATTERN = r" (\S++)(?: \1(?!\S)){3,}+"
_SENTENCE_END_PATTERN = r"""[.!?…:;؟।](?![^\s"'”’»)\]])|[。！？]"""
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "lost_share",
    *(f"n_{rule}_lines" for rule in RULES),
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. The ``per_char`` thresholds apply to individual lines."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5
    max_separators_per_char: float = 0.03
    max_symbols_per_char: float = 0.06
    max_notice_chars: int = 200
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    A line fails the *navigation* rule if it is a bare label or a delimited list of items, the
    *boilerplate* rule if it is a notice or mostly consecutive repeated words, and the *punctuation*
    rule if it has no sentence terminator or too many symbols or doubled marks. Failing lines are
    removed. Blank and duplicate lines are also removed, but don't count toward ``lost_share``.

    ``base_failed`` flags documents with too few words, or too many words in repeated 8-grams.
    Other documents are kept unless ``lost_share``, the fraction of characters removed from their
    distinct lines, exceeds the threshold. Null or blank text has zero for every metric and is not
    kept. Rows are evaluated independently, so duplicate rows and null ids are preserved.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Use a generator so that Spark doesn't recompute the metrics each time one is referenced.
    metrics = F.inline(
        F.array(
            let(F.col("text"), lambda doc_text: _compute_text_metrics(doc_text, rules))
        )
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    return (
        wrap_rows(docs, _METRIC_COLUMNS, text=text)
        .select("row", metrics)
        .select("row", "n_symbols", "words.*", "lines.*")
        .withColumn("base_failed", base_failed)
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share),
        )
        .select("row.*", *_METRIC_COLUMNS)
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass, with their original columns and failing lines removed."""
    passed_docs = apply_quality_rules(
        wrap_rows(docs, [], text=F.col("text")), rules
    ).where("kept")
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    return passed_docs.select(cleaned_row.alias("row")).select("row.*")


def _compute_text_metrics(text: Column, rules: QualityRules) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.struct(
        _count_matches(text, _SYMBOL_PATTERN).alias("n_symbols"),
        let(split_words(text), _compute_word_metrics).alias("words"),
        let(lines, lambda bound_lines: _compute_line_metrics(bound_lines, rules)).alias(
            "lines"
        ),
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def _compute_word_metrics(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    repeat_count = F.when(F.size(words) <= REPEAT_WINDOW, 0).when(
        ~_may_repeat(words), 0
    )
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
        repeat_count.otherwise(_count_repeated_window_words(ngrams))
        .cast("bigint")
        .alias("n_repeat_words"),
    )


def _may_repeat(words: Column) -> Column:
    """Check whether any two n-grams match at four fixed offsets, as a cheap prefilter."""
    num_ngrams = F.size(words) - REPEAT_WINDOW + 1

    def hash_ngrams(word_hashes: Column) -> Column:
        return F.transform(
            F.slice(word_hashes, 1, num_ngrams),
            lambda first_hash, i: F.xxhash64(
                first_hash, *(word_hashes[i + offset] for offset in (2, 5, 7))
            ),
        )

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.size(F.array_distinct(let(word_hashes, hash_ngrams))) < num_ngrams


def _count_repeated_window_words(ngrams: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed_ngrams = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("at"))
    )
    return let(
        let(F.sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )


def _compute_line_metrics(lines: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("rule")
        )

    def count_chars(results: Column) -> Column:
        return F.length(F.array_join(results["line"], ""))

    def summarize_results(results: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return F.size(F.filter(results, lambda entry: entry["rule"] == rule)).cast(
                "bigint"
            )

        passed = F.filter(results, lambda entry: entry["rule"].isNull())
        failed = F.filter(results, lambda entry: entry["rule"].isNotNull())
        lost_share = F.when(
            F.size(failed) > 0, count_chars(failed) / count_chars(results)
        ).otherwise(0.0)
        return F.struct(
            (F.size(lines) - F.size(results)).cast("bigint").alias("n_dup_lines"),
            *(count_failures(rule).alias(f"n_{rule}_lines") for rule in RULES),
            lost_share.alias("lost_share"),
            F.array_join(passed["line"], "\n").alias("clean_text"),
        )

    return let(F.transform(F.array_distinct(lines), evaluate_line), summarize_results)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes them all."""

    def build_alternation(phrases: Sequence[str]) -> str:
        return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"

    def evaluate_rules(length: Column, has_special_chars: Column) -> Column:
        is_short = length <= rules.max_notice_chars
        is_nav_label = is_short & line.rlike(
            rf"(?U)^\W*+{build_alternation(rules.navigation_labels)}\W*+$"
        )
        max_separators = F.greatest(F.lit(1.0), length * rules.max_separators_per_char)
        is_menu = has_special_chars & (
            _count_matches(line, _SEPARATOR_PATTERN) > max_separators
        )
        is_notice = is_short & line.rlike(build_alternation(rules.boilerplate_phrases))
        is_repetitive = 2 * F.octet_length(
            F.regexp_replace(line, _REPEATED_WORD_PATTERN, "")
        ) < F.octet_length(line)
        max_symbols = F.greatest(F.lit(4.0), length * rules.max_symbols_per_char)
        is_noisy = has_special_chars & (
            _count_matches(line, _NOISE_PATTERN) > max_symbols
        )
        return (
            F.when(is_nav_label | is_menu, "navigation")
            .when(is_notice | is_repetitive, "boilerplate")
            .when(is_noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
        )

    line_features = F.struct(
        F.length(line).alias("length"),
        line.rlike(_SEPARATOR_OR_NOISE_CHAR_PATTERN).alias("marked"),
    )
    return let(
        line_features,
        lambda features: evaluate_rules(features["length"], features["marked"]),
    )
