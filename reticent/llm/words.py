"""Vectorized word splitting and hashing for batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reticent.llm.arrays import RaggedArray, span_hashes, translate

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

# Smooth ratios as if each text had this many extra plain letters, so short texts are not penalized.
_PRIOR_BYTES = 60


@dataclass(frozen=True)
class Words:
    """Word offsets into `texts.values`. Text `i` contains words `bounds[i]:bounds[i + 1]`."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashed(self) -> RaggedArray:
        """Return the sequence of 64-bit word hashes for each text."""
        return RaggedArray(
            span_hashes(self.texts.values, self.starts, self.ends), self.bounds
        )


def find_runs(texts: RaggedArray, mask: np.ndarray) -> Words:
    """Find the maximal runs of bytes in each text where `mask` is true."""
    prev_in_run = np.append(False, mask)
    next_in_run = np.append(mask, False)
    is_boundary = prev_in_run != next_in_run
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary & next_in_run)
    ends = np.flatnonzero(is_boundary & prev_in_run)
    return Words(texts, starts, ends, np.searchsorted(starts, texts.bounds))


def split_on_whitespace(texts: RaggedArray) -> Words:
    """Split texts into words on ASCII whitespace."""
    return find_runs(texts, translate(texts.values, _NOT_SPACE).view(bool))


def split_on_punctuation(texts: RaggedArray) -> Words:
    """Split into alphanumeric words, dropping ASCII punctuation, typographic quotes and dashes."""
    data = texts.values
    is_word_byte = translate(data, _ALPHANUMERIC).astype(bool)
    # General Punctuation characters U+2000 to U+203F share this two-byte UTF-8 prefix.
    punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    is_word_byte[punctuation_starts[:, None] + np.arange(3)] = False
    return find_runs(texts, is_word_byte)


def lower_case(column: pa.Array) -> RaggedArray:
    """Apply Unicode-aware lowercasing to a column of UTF-8 texts."""
    return RaggedArray.from_binary(pc.utf8_lower(column.cast(pa.large_string())))


def byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of the ASCII `characters`."""
    return translate(data, bytes(chr(byte) in characters for byte in range(256))).view(
        bool
    )


def byte_class_ratios(texts: RaggedArray, char_classes: Sequence[str]) -> np.ndarray:
    """Return one row per text with the smoothed fraction of its bytes in each character class."""
    counts = [
        texts.count(byte_mask(texts.values, char_class)) for char_class in char_classes
    ]
    return np.column_stack(counts) / (texts.lengths[:, None] + _PRIOR_BYTES)
