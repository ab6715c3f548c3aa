"""Join documents to sparse results, using a Bloom filter to avoid shuffling unmatched documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import checkpoint, measure
from reticent.operators.joins import union_by_name

# Maximum number of Bloom filter rows (two longs each), regardless of the size of the right side.
_WORDS = 2**20

# At this many keys, the Bloom filter's false positive rate is about 50%.
MAX_SIEVED_KEYS = 32 * _WORDS


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return the index of a key's Bloom filter word and a mask of the three bits it sets."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    return F.pmod(key_hash, F.lit(_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def bloom_filtered_join(
    docs: DataFrame, right: DataFrame, how: str = "inner", key: str = "doc_id"
) -> DataFrame:
    """Join `docs` to `right` on `key`. Supports `inner`, `left` and `left_anti` joins.

    If `right` is small, it is broadcast. Otherwise, a fixed-size blocked Bloom filter of its keys
    is broadcast, and only the documents that pass the filter are shuffled. If the keys would
    saturate the filter, all documents are shuffled. All three strategies give the same result.
    """
    measured = measure(right)
    if measured.is_small or measured.count > MAX_SIEVED_KEYS:
        return docs.join(measured.lookup, key, how)
    word_index, mask = _bloom_word_and_mask(F.col(key))
    bloom = F.broadcast(
        checkpoint(measured.rows.groupBy(word_index).agg(F.bit_or(mask)))
    )
    might_match = (bloom[0] == word_index) & (bloom[1].bitwiseAND(mask) == mask)
    joined = docs.join(bloom, might_match, "left_semi").join(measured.rows, key, how)
    return (
        joined
        if how == "inner"
        else union_by_name(joined, docs.join(bloom, might_match, "left_anti"))
    )
