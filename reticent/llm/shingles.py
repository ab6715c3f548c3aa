"""Word shingle sets, MinHash signatures and exact Jaccard comparison of small document groups."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from reticent.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    run_start_mask,
    ngram_hashes,
    mix_hash,
    translate,
)
from reticent.llm.words import split_on_whitespace

_LOWER_CASE_TABLE = bytes(range(256)).lower()

# Maximum number of cells of the set-by-shingle incidence matrix held in memory at once.
_MAX_CELLS = 2**22


def shingle_sets(column: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the distinct 64-bit shingle hashes of each text, after lowercasing ASCII letters.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    texts = RaggedArray.from_binary(column)
    words = split_on_whitespace(
        RaggedArray(translate(texts.values, _LOWER_CASE_TABLE), texts.bounds)
    ).hashed()
    pad_lengths = np.where(
        words.lengths, np.maximum(shingle_size - words.lengths, 0), 0
    )
    padded = RaggedArray(
        np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0),
        lengths_to_bounds(words.lengths + pad_lengths),
    )
    starts = padded.window_starts(shingle_size)
    return RaggedArray(
        ngram_hashes(padded.values, shingle_size)[starts.values], starts.bounds
    ).distinct()


def set_digests(sets: RaggedArray) -> np.ndarray:
    """Compute two 64-bit checksums per set, used to detect identical sets."""
    digests = np.zeros((len(sets), 2), np.uint64)
    non_empty = sets.lengths > 0
    for column, hashes in enumerate((sets.values, mix_hash(sets.values))):
        digests[non_empty, column] = np.add.reduceat(
            hashes, sets.bounds[:-1][non_empty]
        )
    return digests


def minhash_signatures(sets: RaggedArray, num_hashes: int, seed: int) -> np.ndarray:
    """Compute a MinHash signature of `num_hashes` 16-bit values for each set."""
    signatures = np.zeros((len(sets), num_hashes), np.uint16)
    non_empty = sets.lengths > 0
    elements = sets.values.astype(np.uint32)
    set_starts = sets.bounds[:-1][non_empty]
    for column, multiplier in enumerate(
        mix_hash(seed, np.arange(num_hashes)).astype(np.uint32) | 1
    ):
        signatures[non_empty, column] = np.minimum.reduceat(
            elements * multiplier, set_starts
        )
    return signatures


def similar_pairs(sets: RaggedArray, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the pairs with exact Jaccard similarity >= `threshold`."""
    order = np.argsort(sets.values)
    is_group_start = run_start_mask(sets.values[order])
    is_shared = ~(is_group_start & np.append(is_group_start, True)[1:])
    rows = sets.rows[order[is_shared]]
    columns = np.cumsum(is_group_start[is_shared]) - 1
    num_shared = np.count_nonzero(is_group_start & is_shared)
    block_width = _MAX_CELLS // len(sets)
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for block_start in range(0, num_shared, block_width):
        block = slice(
            *np.searchsorted(columns, (block_start, block_start + block_width))
        )
        incidence = np.zeros(
            (len(sets), min(block_width, num_shared - block_start)), np.float32
        )
        incidence[rows[block], columns[block] - block_start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sets.lengths)
    union = sets.lengths[:, None] + sets.lengths - intersection
    return threshold.denominator * intersection >= threshold.numerator * union


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component.

    `adjacency` must be a symmetric boolean matrix whose diagonal is all true.
    """
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, len(adjacency)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
