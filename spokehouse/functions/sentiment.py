"""Lexicon-based sentiment scoring and classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.expressions import Lookup, let

# Polarity modifiers and the score range classified as neutral.
NEGATORS = ("no", "not", "never")
NEGATION_FACTOR = -0.5
EXCLAMATION_FACTOR = 1.25
NEUTRAL_BAND = 0.1

# Thousands of exclamation marks would overflow, and zero times infinity is NaN.
_MAX_EMPHASIS = 1e300


def tokenize_for_sentiment(text: Column) -> Column:
    """Tokenize the text into lowercase letter sequences and individual exclamation marks."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|!"), 0)


def sentiment_score(
    text: Column, get_polarity: Lookup, get_intensity: Lookup
) -> Column:
    """Return the mean score of the words that have a polarity, or 0 if there are none.

    Each polarity is scaled by an intensifier directly before the word, flipped and halved by a negator
    directly before either, boosted by each ``!`` before the next scored word, and clamped to [-1, 1].
    """

    def score_word(tokens: Column, pos: Column, next_pos: Column) -> Column:
        previous = F.get(tokens, pos - 1)
        intensity = get_intensity(previous)
        is_negated = previous.isin(*NEGATORS) | (
            F.get(tokens, pos - 2).isin(*NEGATORS) & intensity.isNotNull()
        )
        span_length = F.coalesce(next_pos, F.size(tokens)) - pos
        exclamations = span_length - F.size(
            F.array_remove(F.slice(tokens, pos + 1, span_length), "!")
        )
        raw_score = (
            get_polarity(tokens[pos])
            * F.coalesce(intensity, F.lit(1.0))
            * F.when(is_negated, NEGATION_FACTOR).otherwise(1.0)
            * F.least(F.pow(EXCLAMATION_FACTOR, exclamations), F.lit(_MAX_EMPHASIS))
        )
        return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_score))

    def score_tokens(tokens: Column) -> Column:
        def average_scores(positions: Column) -> Column:
            scores = F.transform(
                positions,
                lambda pos, i: score_word(tokens, pos, F.get(positions, i + 1)),
            )
            score_sum = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)
            return score_sum / F.greatest(F.size(positions), F.lit(1))

        positions = F.transform(
            tokens, lambda token, pos: F.when(get_polarity(token).isNotNull(), pos)
        )
        return let(F.array_compact(positions), average_scores)

    return let(tokenize_for_sentiment(text), score_tokens)


def sentiment_category(score: Column) -> Column:
    """Label as Positive (> 0.1), Negative (< -0.1) or Neutral, after rounding off float error."""
    rounded = F.round(score, 9)
    return (
        F.when(rounded > NEUTRAL_BAND, "Positive")
        .when(rounded < -NEUTRAL_BAND, "Negative")
        .otherwise("Neutral")
    )
