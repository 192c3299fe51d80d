"""Temperature-based source mixing: sample tokens so that the source distribution is more uniform.

A source's weight is its token share raised to an exponent: 1 keeps the shares, 0 makes them equal.
Its documents are hashed into blocks, and each epoch reads the blocks in a new order until the
source's token budget is reached. The order depends on hashes of ``doc_id`` and not on the text, so
a mixture plan needs only one row per source, and sampling does not need to shuffle the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.frames import wrap_rows, split_words
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import stored

_MAX_BLOCKS = 1 << 16
_BISECTION_STEPS = 40
_OUTPUT_COLUMNS = ("epoch", "block", "position", "weight", "exponent")


@dataclass(frozen=True)
class Temperature:
    """Targets and limits for a source mixture.

    ``target_bits`` is the target entropy of the weights. If it is unset, the target lies a fraction
    ``flatten`` of the way from the corpus's entropy to that of uniform weights. ``max_epochs`` caps
    how often a source is repeated and takes precedence over the target. ``budget_tokens`` defaults
    to the size of the corpus.
    """

    flatten: float = 0.75
    target_bits: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 16_384
    seed: int = 0


def token_counts(docs: DataFrame, token_count: Column | None = None) -> DataFrame:
    """Materialise ``doc_id``, ``source`` and ``n_tokens``, which defaults to the word count."""
    token_count = (
        F.array_size(split_words(F.col("text"))) if token_count is None else token_count
    )
    n_tokens = F.greatest(token_count, F.lit(0)).cast("bigint").alias("n_tokens")
    return stored(docs.select("doc_id", "source", n_tokens), "token-counts")


def plan_mixture(counts: DataFrame, config: Temperature = Temperature()) -> DataFrame:
    """Compute ``tokens``, ``weight``, ``budget`` and the last epoch's cutoff for each ``source``.

    Null is treated as a source of its own; sources with no tokens are omitted. Each budget is met
    to within half a document, or half of a group of rows that share a ``doc_id``.
    """
    totals = counts.groupBy(_source_key()).agg(F.sum("n_tokens").alias("tokens"))
    totals = stored(totals.where("tokens > 0"), "source-tokens")
    # Safe to collect for any number of sources: T tokens give at most sqrt(2 T) distinct totals.
    histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    tokens, source_counts = (column.to_numpy().astype(float) for column in histogram)
    budget = (
        float(tokens @ source_counts)
        if config.budget_tokens is None
        else config.budget_tokens
    )
    exponent = choose_exponent(tokens, source_counts, budget, config)
    weight = F.pow("tokens", exponent) / float(tokens**exponent @ source_counts)
    allocations = totals.select(
        "*",
        weight.alias("weight"),
        F.lit(exponent).alias("exponent"),
        F.round(weight * budget).cast("bigint").alias("budget"),
        F.least(
            F.ceil(F.col("tokens") / config.block_tokens), F.lit(_MAX_BLOCKS)
        ).alias("blocks"),
        F.lit(config.seed).cast("bigint").alias("seed"),
    ).withColumn("last_epoch", F.expr("budget div tokens"))
    plan = allocations.join(
        _compute_last_epoch_cutoffs(counts, allocations), "source_key", "left"
    )
    source = F.when(F.col("source_key") != "", F.substr("source_key", F.lit(2)))
    return stored(plan.withColumn("source", source), "mixture")


def choose_exponent(
    tokens: np.ndarray, source_counts: np.ndarray, budget: float, config: Temperature
) -> float:
    """Choose the mixing exponent, given ``source_counts[i]`` sources of ``tokens[i]`` tokens."""
    if len(tokens) and budget > config.max_epochs * (tokens @ source_counts):
        raise ValueError(
            f"{budget} tokens take more than {config.max_epochs} epochs of the corpus."
        )
    if len(tokens) < 2:
        return 1.0

    def weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (tokens**exponent @ source_counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ source_counts

    def max_source_epochs(exponent: float) -> float:
        return (weights(exponent) * budget / tokens).max()

    default_bits = entropy(1) + config.flatten * (entropy(0) - entropy(1))
    target_bits = default_bits if config.target_bits is None else config.target_bits
    return max(
        _bisect(entropy, target_bits), _bisect(max_source_epochs, config.max_epochs)
    )


def sample_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per ``epoch`` in which it is sampled, if any.

    ``position`` is a number from 0 to 1 shared by the rows of a ``block``. Sorting by it permutes
    each source's blocks and interleaves the sources according to their ``weight``. Rows with the
    same source and ``doc_id``, including nulls, are sampled together.
    """
    rows = wrap_rows(
        docs, _OUTPUT_COLUMNS, doc_id=F.col("doc_id"), source_key=_source_key()
    )
    within_cutoff = F.struct(_block_sort_key(), _row_sort_key()) <= F.struct(
        "block_place", "row_place"
    )
    # The length of a partial epoch is the position of its last block in the hash range.
    epochs = F.col("last_epoch") + F.coalesce(
        _hash_to_unit_interval(F.col("block_place")), F.lit(0.0)
    )
    return (
        rows.join(broadcast_if_small(plan.drop("source")), "source_key")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
        .where((F.col("epoch") < F.col("last_epoch")) | within_cutoff)
        .withColumn(
            "position",
            (F.col("epoch") + _hash_to_unit_interval(_block_sort_key())) / epochs,
        )
        .withColumn("block", _block_id())
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def mix_sources(
    docs: DataFrame,
    config: Temperature = Temperature(),
    token_count: Column | None = None,
) -> DataFrame:
    """Count tokens, plan the mixture and sample it in one call."""
    return sample_mixture(docs, plan_mixture(token_counts(docs, token_count), config))


def _bisect(decreasing_fn: Callable[[float], float], target: float) -> float:
    """Find the smallest exponent in [0, 1] at which ``decreasing_fn`` is at most ``target``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (mid, high) if decreasing_fn(mid) > target else (low, mid)
    return high


def _compute_last_epoch_cutoffs(counts: DataFrame, allocations: DataFrame) -> DataFrame:
    """Find the last block that each source's budget reaches, and the last document in that block.

    One cumulative sum runs over a source's blocks and another within a single block, so no window
    spans all the documents of a source.
    """
    remaining = F.expr("budget % tokens AS left")
    last_epochs = allocations.select(
        "source_key", "blocks", "seed", F.col("last_epoch").alias("epoch"), remaining
    )
    rows = (
        counts.select("doc_id", "n_tokens", _source_key())
        .join(broadcast_if_small(last_epochs), "source_key")
        .select("source_key", "n_tokens", "left", _block_sort_key(), _row_sort_key())
    )

    def compute_remaining_budget(
        df: DataFrame, order_col: str, *partition_cols: str
    ) -> DataFrame:
        sums = df.groupBy(*partition_cols, "left", order_col).agg(
            F.sum("n_tokens").alias("size")
        )
        running_total = F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )
        return sums.withColumn("left", F.col("left") - running_total + F.col("size"))

    block_keys = ["source_key", "block_place"]
    cutoff_blocks = compute_remaining_budget(rows, "block_place", "source_key").where(
        "left > 0 AND left <= size"
    )
    block_rows = rows.drop("left").join(
        broadcast_if_small(cutoff_blocks.drop("size")), block_keys
    )
    by_block = compute_remaining_budget(block_rows, "row_place", *block_keys).groupBy(
        *block_keys
    )
    last_row = F.max(F.when(F.expr("2 * left >= size"), F.col("row_place")))
    return by_block.agg(F.coalesce(last_row, F.lit(-(2**63))).alias("row_place"))


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _block_id() -> Column:
    return F.pmod(F.xxhash64("seed", "doc_id"), "blocks")


def _block_sort_key() -> Column:
    return F.xxhash64("seed", "source_key", "epoch", _block_id()).alias("block_place")


def _row_sort_key() -> Column:
    return F.xxhash64("seed", "source_key", "epoch", "doc_id").alias("row_place")


def _hash_to_unit_interval(hash_col: Column) -> Column:
    return hash_col / 2.0**64 + 0.5
