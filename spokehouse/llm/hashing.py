"""Vectorized 64-bit hashing of words and shingles in text batches, for use on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
_BYTES = [bytes([byte]) for byte in range(256)]
_WHITESPACE_TRANSLATION = b"".join(b" " if b.isspace() else b.lower() for b in _BYTES)
_PUNCTUATION_TRANSLATION = b"".join(
    b.lower() if b.isalnum() or not b.isascii() else b" " for b in _BYTES
)
# Whitespace and punctuation in the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class RaggedArray(NamedTuple):
    """Variable-length rows, one per text. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> RaggedArray:
        values = list_array.flatten().to_numpy().view(np.uint64)
        return cls.of_sizes(values, list_array.value_lengths().to_numpy())

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds, self.values.view(np.int64))

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def run(self, row_index: int) -> np.ndarray:
        return self.values[self.bounds[row_index] : self.bounds[row_index + 1]]

    def sums(self) -> np.ndarray:
        sums = np.zeros(
            (len(self.bounds) - 1, *self.values.shape[1:]), self.values.dtype
        )
        non_empty = self.sizes() > 0
        sums[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return sums

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = is_run_start(values)
        is_first[self.bounds[self.bounds < len(values)]] = True
        return RaggedArray(values, self.bounds).where(is_first)


class TokenizedBatch(NamedTuple):
    """Word offsets into ``data``, the normalized bytes of a batch of texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> RaggedArray:
        """Hash each word in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(chunks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        long_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, tail_counts)
        offsets = 8 * (positions_within_runs(tail_counts) + 1)
        tail_chunks = chunks[self.starts[word_indices] + offsets]
        tail_chunks &= _PREFIX_BYTE_MASKS[
            np.minimum(lengths[word_indices] - offsets, 8)
        ]
        hashes[long_indices] += RaggedArray.of_sizes(
            mix(tail_chunks, offsets), tail_counts
        ).sums()
        return RaggedArray(
            mix(hashes, lengths), np.searchsorted(self.starts, self.text_starts)
        )


class RollingHash:
    """Hashes any subarray in constant time. Equal subarrays get the same hash at any offset."""

    def __init__(self, values: np.ndarray) -> None:
        inverse = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
        self._sums = np.insert(
            np.cumsum(values * np.cumprod(np.full(len(values), _HASH_MULTIPLIER))), 0, 0
        )
        self._shifts = np.cumprod(np.full(len(values), inverse))

    def at(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mix(
            (self._sums[starts + sizes] - self._sums[starts]) * self._shifts[starts],
            sizes,
        )


def mix(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Apply the SplitMix64 mixer, a different bijection on 64-bit values for each salt."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_slot(hashes: np.ndarray, num_slots: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly to ``[0, num_slots)`` using their upper 32 bits."""
    scaled = (hashes >> np.uint64(32)) * np.asarray(num_slots).astype(np.uint64)
    return (scaled >> np.uint64(32)).view(np.int64)


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within consecutive runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedBatch:
    """Split texts on ASCII whitespace and lowercase A-Z."""
    return _tokenize(texts, _WHITESPACE_TRANSLATION)


def tokenize_without_punctuation(texts: pa.Array) -> TokenizedBatch:
    """Split texts into lowercase words without punctuation, preserving character offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    return _tokenize(normalized, _PUNCTUATION_TRANSLATION)


def _tokenize(texts: pa.Array, translation: bytes) -> TokenizedBatch:
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(
        b" ".join([*contents, b" " * 8]).translate(translation), np.uint8
    )
    word_bounds = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    text_starts = np.cumsum([0, *(len(content) + 1 for content in contents)])
    return TokenizedBatch(
        data, word_bounds[0::2].copy(), word_bounds[1::2].copy(), text_starts
    )


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of ``width`` words in order. A shorter non-empty text yields one shingle."""
    word_counts = words.sizes()
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    num_windows = max(len(padded) - width + 1, 0)
    hashes = padded[:num_windows].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + num_windows]
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = words.bounds[:-1] + np.arange(len(word_counts)) * (width - 1)
    return RaggedArray.of_sizes(
        mix(hashes[np.repeat(starts, sizes) + positions_within_runs(sizes)]), sizes
    )


def cuts(column: pa.Array) -> list[slice]:
    """Return CPU-cache-sized slices of a text or hash-list column, never splitting a row."""
    if pa.types.is_list(column.type):
        row_bytes = 8 * column.value_lengths().to_numpy().astype(np.int64)
    else:
        row_bytes = pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(is_run_start(np.cumsum(row_bytes + 64) // SLICE_BYTES))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(column)])]


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones to bound memory usage during hashing."""
    for batch in batches:
        for row_slice in cuts(batch[by]):
            yield batch[row_slice]
