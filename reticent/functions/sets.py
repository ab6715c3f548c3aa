"""Helpers for sets stored as one row per element or as an array column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _element_hashes(element_exprs: tuple[str, ...]) -> tuple[str, str]:
    fields = ", ".join(element_exprs)
    return f"xxhash64('high', {fields})", f"xxhash64('low', {fields})"


def set_fingerprint(*element_exprs: str) -> Column:
    """Aggregate a group's distinct elements into their `size` and a 128-bit digest.

    The digest is order-independent and combines map-side, so sets of any size can be compared
    for equality without collecting them. Elements must be unique within each group.
    """
    high, low = _element_hashes(element_exprs)
    return F.expr(
        f"struct(count(1) AS size, bit_xor({high}) AS high, bit_xor({low}) AS low)"
    )


def fingerprint_without(fingerprint: str, *element_exprs: str) -> Column:
    """Return the fingerprint of a set with one of its elements removed."""
    high, low = _element_hashes(element_exprs)
    return F.expr(
        f"struct({fingerprint}.size - 1 AS size,"
        f" {fingerprint}.high ^ {high} AS high, {fingerprint}.low ^ {low} AS low)"
    )


def to_sorted_set(array: str) -> Column:
    """Sort and deduplicate a string array, dropping nulls. Null input yields an empty array."""
    return F.expr(
        f"sort_array(array_except(coalesce({array}, array()), array(string(NULL))))"
    )


def to_sorted_string(array: str) -> Column:
    """Sort a string array by code point and join with commas. Null input yields an empty string."""
    return F.expr(f"concat_ws(',', sort_array({array}))")
