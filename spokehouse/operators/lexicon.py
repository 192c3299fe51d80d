"""Lexicon-based sentiment scoring for posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.expressions import Lookup, inline_lookup
from spokehouse.functions.means import finite_or_null
from spokehouse.functions.sentiment import (
    sentiment_category,
    sentiment_score,
    tokenize_for_sentiment,
)
from spokehouse.schemas import SOURCE_TABLES
from spokehouse.session import materialize

MAX_INLINE_WORDS = 50_000

# Default English lexicon: sentiment words keyed by polarity and intensifiers keyed by multiplier.
_DEFAULT_POLARITIES = {
    1.0: "amazing awesome best excellent fantastic perfect superb wonderful",
    0.75: "beautiful good great happy impressed impressive love loved lovely loving",
    0.5: "better comfortable enjoy enjoyed friendly fun helpful nice recommend reliable",
    0.25: "durable easy fast fine smooth solid sturdy worth",
    -0.25: "delayed expensive heavy late noisy slow",
    -0.5: "broke broken faulty flimsy overpriced poor rude uncomfortable worse",
    -0.75: "bad disappointed disappointing frustrating hate unhappy useless",
    -1.0: "awful dreadful horrible terrible worst",
}
_DEFAULT_INTENSITIES = {
    1.5: "absolutely extremely incredibly",
    1.25: "really so very",
    0.5: "slightly somewhat",
}


class Lexicon:
    """A sentiment scorer backed by a table of ``word``, ``polarity`` and ``intensity``.

    Lexicons of up to ``max_inline_words`` words are inlined in the scoring expression to avoid a
    shuffle. Larger lexicons are joined to the posts' tokens instead.
    """

    def __init__(
        self, entries_df: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
    ) -> None:
        self._entries = entries_df.select(
            "word",
            *(
                finite_or_null(F.col(name)).alias(name)
                for name in ("polarity", "intensity")
            ),
        )
        self._inline_score: Column | None = None
        head_rows = self._entries.take(max_inline_words + 1)
        if len(head_rows) <= max_inline_words:
            polarity_by_word, intensity_by_word = (
                {
                    entry.word: entry[name]
                    for entry in head_rows
                    if entry[name] is not None
                }
                for name in ("polarity", "intensity")
            )
            self._inline_score = _score(
                inline_lookup(polarity_by_word, "double"),
                inline_lookup(intensity_by_word, "double"),
            )

    @classmethod
    def starter(cls, spark: SparkSession) -> Lexicon:
        """Return a small default English lexicon for use until a full word list is available."""
        rows = [
            (w, p, None)
            for p, words in _DEFAULT_POLARITIES.items()
            for w in words.split()
        ]
        rows += [
            (w, None, i)
            for i, words in _DEFAULT_INTENSITIES.items()
            for w in words.split()
        ]
        return cls(spark.createDataFrame(rows, SOURCE_TABLES["sentiment_lexicon"]))

    def score(self, posts_df: DataFrame) -> DataFrame:
        """Add ``sentiment_score`` and ``sentiment_category``, computed from ``tweet_text``."""
        if self._inline_score is None:
            scored_df = self._score_by_join(posts_df)
        else:
            scored_df = posts_df.withColumn("sentiment_score", self._inline_score)
        return scored_df.withColumn(
            "sentiment_category", sentiment_category(F.col("sentiment_score"))
        )

    def _score_by_join(self, posts_df: DataFrame) -> DataFrame:
        """Join each distinct text's tokens to the lexicon and score posts with the matches."""
        hashed_df = posts_df.withColumn("text_digest", F.sha2("tweet_text", 256))
        tokens = F.array_distinct(tokenize_for_sentiment(F.col("tweet_text")))
        entry = F.struct("word", F.struct("polarity", "intensity"))
        matched_entries_df = (
            hashed_df.select("text_digest", "tweet_text")
            .distinct()
            .select("text_digest", F.explode(tokens).alias("word"))
            .join(self._entries, "word")
            .groupBy("text_digest")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("used_entries"))
        )
        entries = F.col("used_entries")
        score = _score(
            lambda w: entries[w]["polarity"], lambda w: entries[w]["intensity"]
        )
        return (
            hashed_df.join(materialize(matched_entries_df), "text_digest", "left")
            .withColumn("sentiment_score", score)
            .drop("text_digest", "used_entries")
        )


def _score(polarity_lookup: Lookup, intensity_lookup: Lookup) -> Column:
    return sentiment_score(F.col("tweet_text"), polarity_lookup, intensity_lookup)
