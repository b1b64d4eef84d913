"""Vectorized array helpers for Spark tasks. Texts share one buffer to avoid per-word Python loops.

A ragged array is a flat array plus offsets (``bounds``): item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MAX_BATCH_BYTES = 2**19
MAX_BATCH_ROWS = 2048
# 2^64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts stored as a ragged array of UTF-8 bytes. Nulls are treated as empty strings."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TextBatch:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_binary(self) -> pa.Array:
        """Convert to the Arrow type that Spark uses for binary columns."""
        return self.to_arrow().cast(pa.binary())

    def split(
        self, max_bytes: int = MAX_BATCH_BYTES
    ) -> Iterator[tuple[slice, TextBatch]]:
        """Yield (row slice, sub-batch) pairs to limit memory use. Individual texts are never split."""
        start = 0
        while start < len(self):
            max_end = (
                np.searchsorted(self.bounds, self.bounds[start] + max_bytes, "right")
                - 1
            )
            end = int(np.clip(max_end, start + 1, start + MAX_BATCH_ROWS))
            offsets = self.bounds[start : end + 1]
            yield slice(start, end), TextBatch(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = end

    def runs(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and per-text offsets of byte runs that share a nonzero class."""
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[nonzero_runs]
        return (
            starts,
            boundaries[nonzero_runs + 1],
            np.searchsorted(starts, self.bounds),
        )

    def in_words(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 32) & (self.data - np.uint8(9) > 4)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length lists as the rows of a matrix."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    chunks = (
        uint64_view[starts[spans] + offsets]
        & _LOW_BYTES[np.minimum(lengths[spans] - offsets, 8)]
    )
    np.add.at(
        hashes, spans, mix(mix(chunks) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix holding each row's ``features`` in ascending order and their ``values``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(
        cls, rows: np.ndarray, features: np.ndarray, n_rows: int, bits: int
    ) -> SparseRows:
        """Count the occurrences of each feature per row. Feature indices must fit in ``bits`` bits."""
        key_dtype = np.uint32 if n_rows << bits < 2**32 else np.uint64
        keys = np.sort(
            rows.astype(key_dtype) << bits | features.astype(key_dtype, copy=False)
        )
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        boundaries = np.flatnonzero(is_boundary)
        distinct_keys = keys[boundaries[:-1]].astype(np.int64)
        offsets = np.searchsorted(distinct_keys, np.arange(n_rows + 1) << bits)
        return cls(distinct_keys & (2**bits - 1), np.diff(boundaries), offsets)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in zip(self.bounds, self.bounds[1:]):
            yield self.features[start:end], self.values[start:end]

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(parent_indices(self.bounds), values, len(self.bounds) - 1)

    def with_unit_rows(self, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same features and the given positive ``values``, L2-normalized per row."""
        norms = np.repeat(np.sqrt(self.row_sums(values * values)), np.diff(self.bounds))
        return SparseRows(
            self.features, (values / norms).astype(np.float32), self.bounds
        )
