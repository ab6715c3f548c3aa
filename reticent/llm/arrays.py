"""Ragged NumPy arrays for batches of sequences, and vectorized 64-bit hash functions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences in a flat array: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def from_binary(column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> RaggedArray:
        """Read a binary or string column as values of `dtype`; nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
        return RaggedArray(values, (bounds - bounds[0]) // values.itemsize)

    @staticmethod
    def from_matrix(matrix: np.ndarray) -> RaggedArray:
        return RaggedArray(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))

    def to_binary(self) -> pa.Array:
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def part(self, start: int, end: int) -> RaggedArray:
        """Return the rows from `start` (inclusive) to `end` (exclusive)."""
        bounds = self.bounds[start : end + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Copy the given slices of `values` into a new array, one row per slice."""
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def window_starts(self, window_size: int) -> RaggedArray:
        """Return, per row, the start offsets in `values` of all full sliding windows."""
        counts = np.maximum(self.lengths - window_size + 1, 0)
        return RaggedArray(
            concat_ranges(self.bounds[:-1], counts), lengths_to_bounds(counts)
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = run_start_mask(self.rows, sorted_rows.values)
        return RaggedArray(
            sorted_rows.values[is_first], lengths_to_bounds(self.count(is_first))
        )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths`, with a leading zero."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every start and length pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and where any key differs from its previous value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace each byte with its entry in the lookup `table`."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of `data`, zero-padding the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_low_bytes(packed: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Clear all but the low `n_bytes` bytes of each value from `sliding_uint64`."""
    return packed & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def mix_hash(*inputs: np.ndarray | int) -> np.ndarray:
    """Combine the integer `inputs` element-wise into a well-distributed uint64 hash."""
    state = np.zeros(1, np.uint64)
    for values in inputs:
        state = (state + _GOLDEN) + np.asarray(values).astype(np.uint64, copy=False)
        state ^= state >> 30
        state *= _MIX_FIRST
        state ^= state >> 27
        state *= _MIX_SECOND
        state ^= state >> 31
    return state


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span `data[start:end]`. Spans must be non-empty."""
    packed = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix_hash(keep_low_bytes(packed[starts], lengths), lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, tail_counts)
    offset = 8 * concat_ranges(1, tail_counts)
    tail_hashes = mix_hash(
        keep_low_bytes(packed[starts[span] + offset], lengths[span] - offset), -offset
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_bounds(tail_counts)[:-1]
    )
    return hashes


def ngram_hashes(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` tokens by repeatedly doubling the hashed length."""
    hashes = tokens.astype(np.uint64, copy=False)
    covered = 1
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        combined = hashes[:-step] * (_GOLDEN + 2 * covered)
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return mix_hash(hashes)
