"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets of a known size have a bounded Hamming distance. The shingle hash space is partitioned
into parts, and each part into cells. A signature hashes the content of a part with some of its
cells omitted, and every such combination is enumerated. There are enough parts that the differing
elements cannot change every signature, so similar sets are guaranteed to share some.

Set sizes are banded by powers of two, and each band has its own number of parts. A pair is compared
in the band of its larger set, so a set near the top of its band also gets signatures in the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.hashing import (
    RaggedArray,
    slice_batches,
    mix,
    tokenize_on_whitespace,
    positions_within_runs,
    shingles,
    hash_to_slot,
    is_run_start,
)

_MIN_PARTS = 32
# Using more parts than the guarantee requires gives each set redundant signatures, so those that
# consist of boilerplate can be dropped.
_SPARE_PARTS = 1.4
_MIN_BUCKETS = 64
_SHINGLES_PER_BUCKET = 2_000_000
_SIGNATURES_PER_FLUSH = 200_000
_HOT_SLOTS = 1 << 16
_PACKET_SCHEMA = "band bigint, bucket bigint, doc_ids array<bigint>, values array<int>"


class SignatureBatch(NamedTuple):
    """Signatures per set and band. A similar set shares at least ``needed`` of them."""

    rows: np.ndarray
    bands: np.ndarray
    needed: np.ndarray
    signatures: RaggedArray
    blank: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for ``width``-word shingle sets with a Jaccard index >= ``percent`` / 100.

    Each part has ``cells`` cells, and each of its signatures excludes ``omitted`` of them.
    """

    percent: int = 75
    width: int = 5
    cells: int = 3
    omitted: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.width > 0
            and 0 <= self.omitted < self.cells
        ):
            raise ValueError(f"Not a usable scheme: {self}")

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingles of each text."""
        return shingles(tokenize_on_whitespace(texts).hashes(), self.width).distinct()

    def sign(self, sets: RaggedArray) -> Iterator[SignatureBatch]:
        """Yield signatures for non-empty sets in their own band, then in reachable higher bands."""
        sizes = sets.sizes()
        max_match_sizes = sizes * 100 // self.percent
        bands, last_bands = (
            np.frexp(n)[1].astype(np.int64) for n in (sizes, max_match_sizes)
        )
        while (is_active := (bands <= last_bands) & (sizes > 0)).any():
            rows = np.flatnonzero(is_active)
            band_max = (1 << bands[rows]) - 1
            required_parts = (
                self._differences(band_max, band_max) // (self.omitted + 1) + 1
            )
            n_parts = np.maximum(
                (required_parts * _SPARE_PARTS).astype(np.int64), _MIN_PARTS
            )
            distances = self._differences(
                sizes[rows], np.minimum(max_match_sizes[rows], band_max)
            )
            active_sets = RaggedArray.of_sizes(
                sets.values[np.repeat(is_active, sizes)], sizes[rows]
            )
            signatures, is_blank = self._enumerate(active_sets, n_parts, bands[rows])
            yield SignatureBatch(
                rows,
                bands[rows],
                self._unspoiled(n_parts, distances),
                signatures,
                is_blank,
            )
            bands = bands + 1

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _unspoiled(self, n_parts: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Count unchanged signatures in the worst case: differences spread evenly over parts."""
        diff_counts = range(self.omitted + 1)
        unchanged = np.array(
            [*(comb(self.cells - n, self.omitted - n) for n in diff_counts), 0]
        )
        per_part, remainder = np.divmod(distances, n_parts)
        at_floor = unchanged.take(per_part, mode="clip")
        at_ceil = unchanged.take(per_part + 1, mode="clip")
        return (n_parts - remainder) * at_floor + remainder * at_ceil

    def _enumerate(
        self, sets: RaggedArray, n_parts: np.ndarray, bands: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        n_cells = n_parts * self.cells
        sizes = sets.sizes()
        cell_idx = hash_to_slot(sets.values, np.repeat(n_cells, sizes))
        cell_sums = np.zeros(n_cells.sum(), np.uint64)
        np.add.at(
            cell_sums,
            cell_idx + np.repeat(np.cumsum(n_cells) - n_cells, sizes),
            sets.values,
        )
        subsets = combinations(
            cell_sums.reshape(-1, self.cells).T, self.cells - self.omitted
        )
        projections = np.stack([sum(subset) for subset in subsets], axis=1).ravel()
        counts = n_parts * comb(self.cells, self.omitted)
        signatures = mix(
            projections, positions_within_runs(counts) * 64 + np.repeat(bands, counts)
        )
        return RaggedArray.of_sizes(signatures, counts), projections == 0


def find_candidate_docs(
    docs: DataFrame, scheme: PartEnum, total_shingles: int
) -> DataFrame:
    """Return the ``doc_id`` of each document that shares enough signatures to be a near-duplicate.

    This is the only step that shuffles every signature in the corpus, so they are packed into
    arrays and truncated to 32 bits; collisions can only cause false positives. Two occurrences
    prove that a signature is shared, so a task emits a hot signature only twice.

    A set's margin starts as the number of signatures it emitted minus the number a similar set may
    be missing, and drops by one for each shared signature. Negative buckets carry initial margins.
    """
    n_buckets = max(_MIN_BUCKETS, total_shingles // _SHINGLES_PER_BUCKET)

    def flush(
        buffer: list[tuple[np.ndarray, ...]], hot_cache: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        doc_ids, bands, max_missing, counts, signatures = map(
            np.concatenate, zip(*buffer)
        )
        buffer.clear()
        order = _argsort_by_upper_bits(signatures)
        ordered = signatures[order]
        redundant_idx = order[2:][
            (ordered[2:] == ordered[1:-1]) & (ordered[2:] == ordered[:-2])
        ]
        should_emit = hot_cache[hash_to_slot(signatures, _HOT_SLOTS)] != signatures
        should_emit[redundant_idx] = False
        hot_cache[hash_to_slot(signatures[redundant_idx], _HOT_SLOTS)] = signatures[
            redundant_idx
        ]
        emitted = RaggedArray.of_sizes(signatures, counts).where(should_emit)
        row_idx = emitted.owners()
        yield _build_packets(
            bands[row_idx],
            hash_to_slot(emitted.values, n_buckets),
            doc_ids[row_idx],
            emitted.values,
        )
        yield _build_packets(
            bands, -1 - doc_ids % n_buckets, doc_ids, emitted.sizes() - max_missing
        )

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[tuple[np.ndarray, ...]] = []
        hot_cache = np.zeros(_HOT_SLOTS, np.uint64)
        for batch in slice_batches(batches):
            for sig_batch in scheme.sign(scheme.sets(batch["text"])):
                doc_ids = batch["doc_id"].to_numpy()[sig_batch.rows]
                non_blank = sig_batch.signatures.where(~sig_batch.blank)
                max_missing = sig_batch.signatures.sizes() - sig_batch.needed
                buffer.append(
                    (
                        doc_ids,
                        sig_batch.bands,
                        max_missing,
                        non_blank.sizes(),
                        non_blank.values,
                    )
                )
            if sum(len(entry[-1]) for entry in buffer) >= _SIGNATURES_PER_FLUSH:
                yield from flush(buffer, hot_cache)
        if buffer:
            yield from flush(buffer, hot_cache)

    return (
        docs.mapInArrow(emit_signatures, _PACKET_SCHEMA)
        .groupBy("band", "bucket")
        .applyInArrow(_compute_margins, "doc_id bigint, band bigint, margin bigint")
        .groupBy("doc_id", "band")
        .agg(F.sum("margin").alias("margin"))
        .where("margin <= 0")
        .select("doc_id")
    )


def _argsort_by_upper_bits(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort on the upper 32 bits, several times faster than one on all 64."""
    packed = keys.view(np.int64) & -(1 << 32) | np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


def _build_packets(
    bands: np.ndarray, buckets: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    group_keys = buckets * 64 + bands
    order = _argsort_by_upper_bits(group_keys << 32)
    group_starts = np.flatnonzero(is_run_start(group_keys[order]))
    offsets = np.append(group_starts, len(order))
    columns = {
        "band": bands[order[group_starts]],
        "bucket": buckets[order[group_starts]],
        "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids[order]),
        "values": pa.ListArray.from_arrays(offsets, values.astype(np.int32)[order]),
    }
    return pa.record_batch(columns)


def _compute_margins(packets: pa.Table) -> pa.Table:
    list_columns = (packets[name].combine_chunks() for name in ("doc_ids", "values"))
    doc_ids, values = (column.flatten().to_numpy() for column in list_columns)
    if packets["bucket"][0].as_py() < 0:
        margins = values.astype(np.int64)
    else:
        order = _argsort_by_upper_bits(values.astype(np.int64) << 32)
        is_first = is_run_start(values[order])
        is_unique = is_first & np.append(is_first[1:], True)
        doc_ids, shared_counts = np.unique(
            doc_ids[order[~is_unique]], return_counts=True
        )
        margins = -shared_counts
    bands = np.full(len(doc_ids), packets["band"][0].as_py())
    return pa.table({"doc_id": doc_ids, "band": bands, "margin": margins})


def explode_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Replace ``shingles`` with one row per signature; ``blank`` ones cover no shingles."""

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sig_batch in _compute_batch_signatures(batches, scheme):
            row_idx = sig_batch.signatures.owners()
            columns = {
                **dict(zip(rows.column_names, rows.take(row_idx).columns)),
                "band": sig_batch.bands[row_idx],
                "needed": sig_batch.needed[row_idx],
                "signature": sig_batch.signatures.values.view(np.int64),
                "blank": sig_batch.blank,
            }
            yield pa.record_batch(columns)

    signature_schema = "band bigint, needed bigint, signature bigint, blank boolean"
    return sets.mapInArrow(
        emit_signatures, f"{sets.drop('shingles').schema.toDDL()}, {signature_schema}"
    )


def select_min_signatures(sets: DataFrame, scheme: PartEnum, count: int) -> DataFrame:
    """Return each set's ``count`` smallest signatures per band.

    A near-duplicate is likely to share some of them.
    """

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sig_batch in _compute_batch_signatures(batches, scheme):
            ordered = sig_batch.signatures.where(~sig_batch.blank).distinct()
            smallest = ordered.where(positions_within_runs(ordered.sizes()) < count)
            doc_ids = rows["doc_id"].take(smallest.owners())
            yield pa.record_batch(
                {"doc_id": doc_ids, "signature": smallest.values.view(np.int64)}
            )

    return sets.mapInArrow(emit_signatures, "doc_id bigint, signature bigint")


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], scheme: PartEnum
) -> Iterator[tuple[pa.RecordBatch, SignatureBatch]]:
    for batch in slice_batches(batches, by="shingles"):
        for sig_batch in scheme.sign(RaggedArray.from_arrow(batch["shingles"])):
            yield batch.drop_columns("shingles").take(sig_batch.rows), sig_batch
