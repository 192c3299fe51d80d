"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical shingle sets are deduplicated to the lowest id, their *original*.
2. PartEnum signatures prune originals that cannot have a match, usually most of them.
3. Each remaining set is compared with a few high-centrality sets that share its signatures. This
   connects a near-duplicate cluster of any size in linear time.
4. Sets that share a rare signature but are not yet connected are compared, which finds every edge
   missed in step 3. Comparisons run in tiles of bounded size, so candidate pairs are never
   materialized as rows.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.frames import (
    SideTableWriter,
    wrap_rows,
    freeing_shuffle_files,
    sanitize_text,
)
from spokehouse.llm.hashing import RaggedArray, slice_batches, mix
from spokehouse.llm.partenum import (
    PartEnum,
    select_min_signatures,
    find_candidate_docs,
    explode_signatures,
)
from spokehouse.operators.graph import connected_components
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import stored

BLOCK_SHINGLES = 100_000

_BLOCKING_SIGNATURES = 16
_SHINGLES_PER_FILE = 20_000_000
_SET_KEY = ["n_shingles", "sum_a", "sum_b"]
_ROW_KEY = ["doc_id", "text_key"]


class JaccardJoin:
    """Similarity self-join of ``docs``. The constructor runs steps 1 and 2 once for all results.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    yields one shingle. Texts with no words and rows with a null ``doc_id`` never match. Rows that
    share a ``doc_id`` count as one document, represented by their largest shingle set.
    """

    def __init__(
        self,
        docs: DataFrame,
        scheme: PartEnum = PartEnum(),
        block_shingles: int = BLOCK_SHINGLES,
    ) -> None:
        self.scheme = scheme
        self.block_shingles = block_shingles
        texts = docs.select(
            F.col("doc_id").cast("bigint"), _text_key().alias("text_key"), "text"
        )
        self._rows = stored(_compute_fingerprints(texts, scheme), "fingerprints")
        total_shingles = self._rows.agg(F.sum("n_shingles")).first()[0] or 0
        writer = self._side = SideTableWriter(
            docs.sparkSession, total_shingles // _SHINGLES_PER_FILE
        )
        valid_rows = self._rows.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        unique_docs = _deduplicate_by_key(
            valid_rows, ["doc_id"], F.max(F.struct(*_SET_KEY, "text_key"))
        )
        originals = _deduplicate_by_key(
            unique_docs, _SET_KEY, F.min(F.struct(*_ROW_KEY))
        )
        originals = writer.stored(originals, "originals")
        original_ids = originals.select(*_SET_KEY, F.col("doc_id").alias("original_id"))
        duplicates = unique_docs.join(original_ids, _SET_KEY).where(
            "doc_id != original_id"
        )
        self._copies = writer.stored(
            duplicates.select("doc_id", "original_id"), "copies"
        )

        redundant_keys = valid_rows.select(*_ROW_KEY).join(
            originals, _ROW_KEY, "left_anti"
        )
        texts = texts.dropna(subset="doc_id").join(
            writer.lookup(redundant_keys), _ROW_KEY, "left_anti"
        )
        texts = texts.select("doc_id", sanitize_text())
        with freeing_shuffle_files(docs.sparkSession):
            candidates = writer.lookup(
                find_candidate_docs(texts, scheme, total_shingles)
            )
        self._sets = stored(
            _sets(texts.join(candidates, "doc_id", "left_semi"), scheme), "sets"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``original_id`` per input row.

        ``component_id`` is the lowest id in the row's connected component, including its own.
        """
        # Materialize the edges separately so Spark can split a join skewed by a popular center.
        star_components = connected_components(
            self._side.stored(self._star_links(), "stars")
        )
        cross_edges = self._open_links(star_components, spanning=True).drop(
            "similarity"
        )
        roots = connected_components(star_components.union(cross_edges)).toDF(
            "original_id", "root"
        )
        component_id = F.coalesce("root", "original_id").alias("component_id")
        joined = self.members().join(roots, "original_id", "left")
        return joined.select("doc_id", "n_shingles", component_id, "original_id")

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and the canonical ``original_id`` per input row."""
        original_id = F.coalesce("original_id", "doc_id").alias("original_id")
        joined = self._rows.join(self._copies, "doc_id", "left")
        return joined.select("doc_id", "n_shingles", original_id)

    def pairs(self) -> DataFrame:
        """Return all similar pairs of originals: ``left_id`` < ``right_id``, and ``similarity``.

        Unlike :meth:`components`, this is quadratic in the size of a near-duplicate cluster.
        """
        empty_roots = self._copies.limit(0).toDF("node", "root")
        return self._open_links(empty_roots, spanning=False).distinct()

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents similar to it."""
        members = stored(
            self.members().dropna().drop("n_shingles").distinct(), "members"
        )
        group_sizes = stored(members.groupBy("original_id").count(), "classes")
        directed_edges = F.expr(
            "stack(2, left_id, right_id, right_id, left_id) AS (own_id, original_id)"
        )
        neighbor_counts = (
            self.pairs()
            .select(directed_edges)
            .join(group_sizes, "original_id")
            .select("own_id", "count")
        )
        totals = (
            group_sizes.union(neighbor_counts)
            .groupBy("original_id")
            .agg(F.sum("count").alias("total"))
        )
        joined = members.join(stored(totals, "link-counts"), "original_id")
        return joined.select("doc_id", (F.col("total") - 1).alias("n_links"))

    def _enough(self, overlap_col: str, size_col: str, other_size_col: str) -> Column:
        """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
        union_size = F.col(size_col) + F.col(other_size_col) - F.col(overlap_col)
        return (
            100 * F.col(overlap_col).cast("bigint") >= self.scheme.percent * union_size
        )

    def _star_links(self) -> DataFrame:
        """Compare each set with the most central set for each of its smallest signatures.

        A set has high centrality if its signatures are frequent, as in a heavily duplicated text.
        """
        signatures = stored(
            select_min_signatures(self._sets, self.scheme, _BLOCKING_SIGNATURES),
            "meetings",
        )
        signature_counts = self._side.stored(
            signatures.groupBy("signature").count().where("count > 1"), "crowds"
        )
        centrality = F.sum(F.log("count")).over(Window.partitionBy("doc_id"))
        ranked = signatures.join(signature_counts, "signature").withColumn(
            "rank", centrality
        )
        signatures = self._side.stored(ranked, "meetings")
        center_id = F.max(F.struct("rank", "doc_id"))["doc_id"].alias("centre")
        centers = self._side.stored(
            signatures.groupBy("signature").agg(center_id), "centres"
        )
        candidates = signatures.join(centers, "signature").where("doc_id != centre")
        pairs = candidates.select("doc_id", "centre").toDF("a", "b").distinct()
        for id_col in pairs.columns:
            pairs = pairs.join(
                self._sets.toDF(id_col, f"{id_col}_size", f"{id_col}_shingles"), id_col
            )
        return (
            pairs.withColumn(
                "overlap", F.size(F.array_intersect("a_shingles", "b_shingles"))
            )
            .where(self._enough("overlap", "a_size", "b_size"))
            .select("a", "b")
        )

    def _open_links(self, roots: DataFrame, spanning: bool) -> DataFrame:
        """Find edges between sets that ``roots`` does not already connect.

        With ``spanning``, return only enough edges to give the same connectivity.
        """
        sets = self._open_sets(roots)
        postings = self._rare_signatures(sets)
        # Sets in a signature's main component only need comparing with sets outside it.
        is_external = F.col("component") != F.col("main")
        signature_blocks = postings.groupBy("signature").agg(
            F.collect_set("block").alias("blocks"),
            F.collect_set(F.when(is_external, F.col("block"))).alias("strange_blocks"),
        )
        target_blocks = F.when(is_external, F.col("blocks")).otherwise(
            F.col("strange_blocks")
        )
        targets_by_doc = (
            postings.join(self._side.stored(signature_blocks, "holders"), "signature")
            .groupBy("doc_id")
            .agg(
                F.array_distinct(F.flatten(F.collect_set(target_blocks))).alias(
                    "visits"
                )
            )
        )
        threshold_percent = self.scheme.percent

        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_edges_in_tile(tile, threshold_percent, spanning)

        return (
            sets.join(targets_by_doc, "doc_id")
            .select(
                "doc_id",
                "component",
                "shingles",
                "block",
                F.explode("visits").alias("visit"),
            )
            .withColumn("tile", F.xxhash64(F.array_sort(F.array("block", "visit"))))
            .groupBy("tile")
            .applyInArrow(
                find_edges, "left_id bigint, right_id bigint, similarity double"
            )
        )

    def _open_sets(self, roots: DataFrame) -> DataFrame:
        """Return sets that share enough shingles with other components (``reach``) to match.

        Each set is assigned a ``block`` of bounded size. Similar sets tend to have the same minimum
        shingle, so using it as the blocking key keeps the number of tiles small.
        """
        roots = broadcast_if_small(roots.toDF("doc_id", "root"))
        component = F.coalesce("root", "doc_id").alias("component")
        sets = self._sets.join(roots, "doc_id", "left").select(
            *self._sets.columns, component
        )
        doc_shingles = sets.select(
            "doc_id", "size", "component", F.explode("shingles").alias("shingle")
        )
        is_cross_component = (F.min("component") != F.max("component")).alias(
            "crossing"
        )
        shared_shingles = doc_shingles.groupBy("shingle").agg(
            is_cross_component, F.min("size").alias("least_size")
        )
        shared_shingles = self._side.stored(
            shared_shingles.where("crossing").drop("crossing"), "crossings"
        )
        # A match can only contain a shingle if it is at least as large as the smallest set with it.
        size_window = Window.partitionBy("doc_id").orderBy("least_size")
        overlap_bounds = (
            doc_shingles.join(shared_shingles, "shingle")
            .groupBy("doc_id", "size", "least_size")
            .agg(F.count("*").alias("shared"), F.min("shingle").alias("anchor"))
            .withColumn("reach", F.sum("shared").over(size_window))
            .withColumn("partner_size", F.greatest("least_size", "reach"))
            .groupBy("doc_id", "size")
            .agg(
                F.bool_or(self._enough("reach", "size", "partner_size")).alias("open"),
                F.max("reach").alias("reach"),
                F.min("anchor").alias("anchor"),
            )
        )
        overlap_bounds = self._side.stored(overlap_bounds.where("open"), "reaches")
        num_splits = F.ceil(F.sum("size") / self.block_shingles).alias("splits")
        block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), "splits")).alias(
            "block"
        )
        blocks = overlap_bounds.join(
            self._side.lookup(overlap_bounds.groupBy("anchor").agg(num_splits)),
            "anchor",
        )
        blocks = broadcast_if_small(blocks.select("doc_id", "reach", block_id))
        return stored(sets.join(blocks, "doc_id"), "open-sets")

    def _rare_signatures(self, sets: DataFrame) -> DataFrame:
        """Select the signatures each set uses to find candidates in other components.

        Matching sets share at least ``needed`` signatures, so each can drop its ``needed - 1`` most
        frequent ones without losing a match (prefix filtering). This keeps boilerplate from
        generating candidate pairs.
        """
        signatures = explode_signatures(sets, self.scheme)
        signature_stats = (
            signatures.groupBy("signature", "component")
            .agg(F.count("*").alias("holders"), F.min("size").alias("least_size"))
            .groupBy("signature")
            .agg(
                F.count("*").alias("components"),
                F.sum("holders").alias("holders"),
                F.min("least_size").alias("least_size"),
                F.max_by("component", "holders").alias("main"),
            )
            .where("components > 1")
        )
        sort_order = F.desc("blank"), F.desc("holders"), "signature"
        frequency_rank = F.row_number().over(
            Window.partitionBy("doc_id", "band").orderBy(*sort_order)
        )
        rare_signatures = (
            signatures.join(self._side.stored(signature_stats, "crowds"), "signature")
            .withColumn("place", frequency_rank)
            .where(
                F.expr("place >= needed") & self._enough("reach", "size", "least_size")
            )
        )
        postings = rare_signatures.select(
            "signature", "doc_id", "block", "component", "main"
        )
        return self._side.stored(postings, "postings")


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Keep the lowest-id document in each connected component, with all its columns.

    If several rows share that id, the one with the longest text is kept. Rows with a null id and
    texts with no words are never treated as near duplicates.
    """
    doc_status = (
        JaccardJoin(docs, scheme)
        .components()
        .dropna(subset="doc_id")
        .groupBy("doc_id", F.expr("doc_id = component_id").alias("stays"))
        .count()
    )
    doc_status = stored(doc_status.where("not stays or count > 1"), "duplicates")
    rows = wrap_rows(
        docs, [], doc_id=F.col("doc_id"), size=F.length("text"), text_key=_text_key()
    )
    deduplicated = rows.join(
        broadcast_if_small(doc_status.select("doc_id")), "doc_id", "left_anti"
    ).select("row")
    if not (duplicate_ids := doc_status.where("stays").select("doc_id")).isEmpty():
        duplicate_groups = rows.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
        ).groupBy("doc_id")
        longest_row = F.max_by("row", F.struct("size", "text_key"))
        deduplicated = deduplicated.union(
            duplicate_groups.agg(longest_row).drop("doc_id")
        )
    return deduplicated.select("row.*")


def _text_key() -> Column:
    return F.xxhash64("text")


def _deduplicate_by_key(
    df: DataFrame, key_cols: list[str], agg_expr: Column
) -> DataFrame:
    return (
        df.groupBy(*key_cols)
        .agg(agg_expr.alias("chosen"))
        .select(*key_cols, "chosen.*")
    )


def _find_edges_in_tile(
    tile: pa.Table, threshold_percent: int, spanning: bool
) -> pa.Table:
    """Find edges by exact overlap, probing with each set outside the tile's largest component."""
    doc_ids = tile["doc_id"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    sets = RaggedArray.from_arrow(tile["shingles"].combine_chunks())
    vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
    sets, sizes = RaggedArray(shingle_ids, sets.bounds), sets.sizes()
    components, counts = np.unique(labels, return_counts=True)
    edges = [(doc_ids[:0], doc_ids[:0], np.zeros(0))]
    for probe in np.flatnonzero(labels != components[counts.argmax()]):
        in_probe = np.zeros(len(vocabulary), np.int64)
        in_probe[sets.run(probe)] = 1
        overlaps = np.add.reduceat(in_probe[shingle_ids], sets.bounds[:-1])
        union_sizes = sizes + sizes[probe] - overlaps
        matches = np.flatnonzero(
            (100 * overlaps >= threshold_percent * union_sizes)
            & (labels != labels[probe])
        )
        if spanning:
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            matches = matches[first_indices]
            labels[np.isin(labels, matched_labels)] = labels[probe]
        endpoints = doc_ids[probe], doc_ids[matches]
        edges.append(
            (
                np.minimum(*endpoints),
                np.maximum(*endpoints),
                overlaps[matches] / union_sizes[matches],
            )
        )
    return pa.table(
        [*map(np.concatenate, zip(*edges))], ["left_id", "right_id", "similarity"]
    )


def _compute_fingerprints(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Compute each row's shingle count and two hash sums that form a 128-bit set fingerprint."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = scheme.sets(batch["text"])
            sums = sets.sums(), RaggedArray(mix(sets.values), sets.bounds).sums()
            keys = [sets.sizes(), *(total.view(np.int64) for total in sums)]
            yield pa.record_batch(
                [*batch.select(_ROW_KEY).columns, *keys], _ROW_KEY + _SET_KEY
            )

    schema = ", ".join(f"{name} bigint" for name in _ROW_KEY + _SET_KEY)
    return texts.select(*_ROW_KEY, sanitize_text()).mapInArrow(
        fingerprint_batches, schema
    )


def _sets(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = scheme.sets(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "size": sets.sizes(),
                "shingles": sets.to_arrow(),
            }
            yield pa.record_batch(columns)

    schema = "doc_id bigint, size bigint, shingles array<bigint>"
    return texts.distinct().mapInArrow(shingle_batches, schema)
