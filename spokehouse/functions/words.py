"""Tokenization, word counts and word count serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.expressions import let

WORDS_PER_POST = 10

_CONTRACTION_PATTERN = r"n't(?![\p{L}\p{Nd}])"
# Consumes a whole token, hyphenated parts included, and captures it only if it is a word.
_TOKEN_PATTERN = (
    r"(\p{L}{3,}+)(?!\p{Nd}|-[\p{L}\p{Nd}])" r"|[\p{L}\p{Nd}]++(?:-[\p{L}\p{Nd}]++)*+"
)
_WORD_COUNT_PATTERN = r"\('([^']*+)', (\d{1,18})\)"
_WORD_LIST_PATTERN = rf"\A\[(?:{_WORD_COUNT_PATTERN}(?:, {_WORD_COUNT_PATTERN})*+)?\]\z"


def terms(text: Column) -> Column:
    """Tokenize the text into lowercase alphanumeric terms."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def words(text: Column) -> Column:
    """Extract the lowercased alphabetic tokens of three or more characters, in order.

    ``n't`` is removed first. A hyphenated compound counts as one token and is therefore excluded.
    """
    normalized = F.regexp_replace(F.lower(text), _CONTRACTION_PATTERN, "")
    return F.array_remove(
        F.regexp_extract_all(normalized, F.lit(_TOKEN_PATTERN), 1), ""
    )


def top_words(text: Column, limit: int = WORDS_PER_POST) -> Column:
    """Return the most frequent words as ``array<struct<word, count>>``, ties by first occurrence."""

    def rank_words(tokens: Column) -> Column:
        unit_counts = F.transform(
            F.slice(tokens, 1, limit), lambda word: _word_count_struct(word, F.lit(1))
        )
        ranked_counts = F.transform(
            F.slice(_rank_word_counts(tokens), 1, limit),
            lambda run: _word_count_struct(run["word"], -run["minus"]),
        )
        all_distinct = F.size(F.array_distinct(tokens)) == F.size(tokens)
        return F.when(all_distinct, unit_counts).otherwise(ranked_counts)

    return let(words(text), rank_words)


def _rank_word_counts(tokens: Column) -> Column:
    """Rank words by frequency in O(n log n) by sorting and run-length encoding them."""

    def encode_runs(sorted_tokens: Column) -> Column:
        run_starts = F.filter(
            F.transform(sorted_tokens, lambda _, pos: pos),
            lambda pos: ~sorted_tokens[pos]["word"].eqNullSafe(
                F.get(sorted_tokens, pos - 1)["word"]
            ),
        )

        def build_run(start: Column, end: Column) -> Column:
            return F.struct(
                (start - F.coalesce(end, F.size(sorted_tokens))).alias("minus"),
                sorted_tokens[start]["at"].alias("at"),
                sorted_tokens[start]["word"].alias("word"),
            )

        return let(
            run_starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), build_run)
        )

    indexed_tokens = F.transform(
        tokens, lambda word, pos: F.struct(word.alias("word"), pos.alias("at"))
    )
    return F.sort_array(let(F.sort_array(indexed_tokens), encode_runs))


def _word_count_struct(word: Column, count: Column) -> Column:
    return F.struct(word.alias("word"), count.cast("bigint").alias("count"))


def encode_word_list(entries: Column) -> Column:
    """Serialize word counts in the staging file format: ``[('bell', 2), ('the', 1)]``."""
    pairs = F.transform(
        entries,
        lambda entry: F.concat(
            F.lit("('"),
            entry["word"],
            F.lit("', "),
            entry["count"].cast("string"),
            F.lit(")"),
        ),
    )
    return F.concat(F.lit("["), F.array_join(pairs, ", "), F.lit("]"))


def is_word_list(encoded: Column) -> Column:
    """Check whether the entire string matches the :func:`encode_word_list` format."""
    return encoded.rlike(_WORD_LIST_PATTERN)


def decode_word_list(encoded: Column) -> Column:
    """Parse :func:`encode_word_list` output without evaluating it as code; null if malformed."""
    tokens, counts = (
        F.regexp_extract_all(encoded, F.lit(_WORD_COUNT_PATTERN), group)
        for group in (1, 2)
    )
    return F.when(is_word_list(encoded), F.zip_with(tokens, counts, _word_count_struct))
