"""A bounded-size membership filter, sent to tasks in place of an unbounded set of hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from reticent.operators.execution import SizedCheckpoint

# A filter allocates 64 bits per hash, capped at 16 MiB in total.
_MAX_SLOTS = 2**21


@dataclass(frozen=True)
class BitFilter:
    """A single-hash Bloom filter: no false negatives; false positives rise for very large sets."""

    slots: np.ndarray

    @staticmethod
    def of(source: SizedCheckpoint, hash_column: str) -> BitFilter:
        slots = np.zeros(min(source.count + 1, _MAX_SLOTS), np.int64)
        slot_masks = (
            source.rows.groupBy(
                F.expr(f"pmod(shiftright({hash_column}, 6), {len(slots)}) AS slot")
            )
            .agg(F.expr(f"bit_or(shiftleft(1L, int({hash_column} & 63))) AS bits"))
            .toArrow()
        )
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return BitFilter(slots)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.slots[(hashes >> 6) % len(self.slots)] >> (hashes & 63) & 1
        ).astype(bool)
