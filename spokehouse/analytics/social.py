"""Social media analytics: brand and product mentions, word frequency, trends and centrality."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.dates import leading_time, week_start
from spokehouse.functions.expressions import Lookup, inline_lookup, let
from spokehouse.functions.text import contains_any
from spokehouse.functions.words import terms, top_words, words
from spokehouse.operators.graph import page_rank
from spokehouse.operators.lexicon import Lexicon
from spokehouse.operators.posts import filter_non_blank
from spokehouse.operators.routing import HOME_COMPANY
from spokehouse.operators.sales import ReadTable

MAX_INLINE_PREFIXES = 50_000

_SKETCH_SHARDS = 256


def count_brand_mentions(
    posts: DataFrame, lexicon: Lexicon, brand: str = HOME_COMPANY
) -> DataFrame:
    """Count posts and brand mentions per posting date, and aggregate the mentions' sentiment."""
    text = F.col("tweet_text")
    category = F.col("sentiment_category")
    posting_date = F.to_date(F.coalesce(leading_time(text), "collected_at"))
    is_mention = F.col("mention")
    return (
        lexicon.score(filter_non_blank(posts))
        .withColumns(
            {"posting_date": posting_date, "mention": contains_any(text, [brand])}
        )
        .where(F.col("posting_date").isNotNull())
        .groupBy("posting_date")
        .agg(
            F.count("*").alias("post_count"),
            F.count_if(is_mention).alias("mention_count"),
            F.count_if(is_mention & (category == "Positive")).alias(
                "positive_mentions"
            ),
            F.count_if(is_mention & (category == "Negative")).alias(
                "negative_mentions"
            ),
            F.avg(F.when(is_mention, F.col("sentiment_score"))).alias(
                "avg_mention_score"
            ),
        )
    )


def find_trending_words(posts: DataFrame, limit: int = 20) -> DataFrame:
    """Return each week's words with the largest week-over-week increase in post count."""
    weekly = (
        posts.where(F.col("collected_at").isNotNull())
        .select(
            week_start(F.to_date("collected_at")).alias("week_start"),
            F.explode(top_words(F.col("tweet_text"))["word"]).alias("word"),
        )
        .groupBy("week_start", "word")
        .agg(F.count("*").alias("post_count"))
    )
    prior_week = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    increase = F.col("post_count") - F.col("previous_count")
    rank_window = Window.partitionBy("week_start").orderBy(increase.desc(), "word")
    return (
        weekly.withColumn(
            "previous_count", F.zeroifnull(F.max("post_count").over(prior_week))
        )
        .where(increase > 0)
        .withColumn("trend_rank", F.row_number().over(rank_window))
        .where(F.col("trend_rank") <= limit)
        .select("week_start", "trend_rank", "word", "post_count", "previous_count")
    )


def count_product_mentions(
    posts: DataFrame,
    lexicon: Lexicon,
    read: ReadTable,
    max_inline_openings: int = MAX_INLINE_PREFIXES,
) -> DataFrame:
    """Count the posts containing each full product name, with their sentiment and units ordered.

    To avoid a cross join of posts and names, each post is exploded into n-grams of the same lengths
    as the names. The n-grams are counted, and the counts are joined to the names.
    """
    units = (
        read("raw_salesorderdetail")
        .groupBy("productid")
        .agg(F.sum("orderqty").alias("units"))
    )
    products = read("raw_product").where(F.col("name").isNotNull())
    product_names = (
        products.join(units, "productid", "left")
        .groupBy(F.col("name").alias("product_name"))
        .agg(F.zeroifnull(F.sum("units")).alias("units_ordered"))
        .withColumn("phrase", F.array_join(terms(F.col("product_name")), " "))
    )
    phrases = _extract_candidate_phrases(
        F.col("tweet_text"), _build_name_length_lookup(products, max_inline_openings)
    )
    mentions = (
        lexicon.score(filter_non_blank(posts))
        .withColumn("phrase", F.explode(phrases))
        .groupBy("phrase")
        .agg(
            F.count("*").alias("mention_count"),
            F.count_if(F.col("sentiment_category") == "Negative").alias(
                "negative_count"
            ),
            F.avg("sentiment_score").alias("avg_sentiment_score"),
        )
    )
    return product_names.join(mentions, "phrase", "left").select(
        "product_name",
        F.zeroifnull("mention_count").alias("mention_count"),
        F.zeroifnull("negative_count").alias("negative_count"),
        "avg_sentiment_score",
        "units_ordered",
    )


def _build_name_length_lookup(products: DataFrame, max_inline_openings: int) -> Lookup:
    """Build a lookup from a token to the token counts of the product names that start with it.

    If there are too many distinct first tokens to inline, every token maps to all name lengths.
    """
    tokens = terms(F.col("name"))
    name_lengths = (
        products.select(F.get(tokens, 0), F.size(tokens))
        .toDF("opening", "length")
        .dropna()
    )
    prefixes = (
        name_lengths.groupBy("opening")
        .agg(F.collect_set("length"))
        .take(max_inline_openings + 1)
    )
    if len(prefixes) <= max_inline_openings:
        return inline_lookup(dict(prefixes), "array<int>")
    all_lengths = F.lit(name_lengths.agg(F.collect_set("length")).first()[0])
    return lambda _: all_lengths


def _extract_candidate_phrases(text: Column, length_lookup: Lookup) -> Column:
    def build_ngrams(tokens: Column) -> Column:
        def build_ngrams_at(token: Column, i: Column) -> Column:
            lengths = length_lookup(token)
            return F.transform(
                lengths, lambda n: F.array_join(F.slice(tokens, i + 1, n), " ")
            )

        return F.array_distinct(
            F.flatten(F.array_compact(F.transform(tokens, build_ngrams_at)))
        )

    return let(terms(text), build_ngrams)


def find_frequent_words(posts: DataFrame, share: float = 0.001) -> DataFrame:
    """Find words with a relative frequency of at least ``share``, in one pass with fixed memory.

    All such heavy hitters are returned, and no word below ``share / 2`` is. The error in each count
    is less than ``share / 4`` times the total word count.
    """
    # A sketch that tracks k items has an error of at most 3.5 / k times the total item count.
    sketch_size = math.ceil(3.5 / (share / 4))
    cutoff = share * 3 / 4
    shard = F.pmod(F.spark_partition_id(), F.lit(_SKETCH_SHARDS)).alias("shard")
    sketches = (
        posts.select(shard, F.explode(words(F.col("tweet_text"))).alias("word"))
        .groupBy("shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {sketch_size})").alias("sketch"),
            F.count("*").alias("seen"),
        )
    )
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("seen").alias("total_words"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    return merged.select(
        F.inline(top_k).alias("word", "estimated_count"), "total_words"
    ).where(F.col("estimated_count") >= F.col("total_words") * cutoff)


def compute_word_pagerank(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute word PageRank, weighting edges by co-occurrence in each post's top ten words."""
    edges = (
        posts.select(
            F.explode(F.array(top_words(F.col("tweet_text"))["word"])).alias("words")
        )
        .select("words", F.explode("words").alias("one"))
        .select("one", F.explode("words").alias("other"))
        .where(F.col("one") < F.col("other"))
        .groupBy("one", "other")
        .count()
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "word")
