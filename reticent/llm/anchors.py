"""Filter out most unique token windows in a corpus without shuffling one row per window.

A window's anchor is its minimizer: the shorter n-gram inside it with the smallest hash
(Schleimer, Wilkerson and Aiken 2003). Adjacent windows usually share an anchor and form
a run. Equal windows always have equal anchors, so a run whose anchor occurs once in the corpus
contains no duplicate window. Hash collisions can only cause false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.llm.arrays import RaggedArray, run_start_mask, ngram_hashes, mix_hash
from reticent.llm.batches import map_chunks
from reticent.llm.spans import TokenUnit
from reticent.operators.execution import checkpoint, checkpoint_as_table

# Text chunk size at which the hashes (eight bytes per token) fit in the CPU cache.
CACHED_BYTES = 2**17

# With at least this many candidate anchors per window, runs are few enough to checkpoint.
_MANY_CHOICES = 32


@dataclass(frozen=True)
class AnchorRuns:
    """Each run's row index, start offset in the flat token array, window count and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def anchor_runs(tokens: RaggedArray, window_size: int, ngram_size: int) -> AnchorRuns:
    """Split each row's windows into runs that share the same occurrence of an anchor n-gram."""
    hashes = ngram_hashes(tokens.values, ngram_size)
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    n_candidates = window_size - ngram_size + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    starts = tokens.window_starts(window_size)
    minimizers = minimizers[starts.values]
    run_starts = np.flatnonzero(run_start_mask(minimizers))
    return AnchorRuns(
        rows=np.searchsorted(starts.bounds, run_starts, "right") - 1,
        starts=starts.values[run_starts],
        windows=np.diff(run_starts, append=len(minimizers)),
        anchors=hashes[minimizers[run_starts] & 0xFFFFFFFF].view(np.int64),
    )


def _context_hashes(
    tokens: RaggedArray, runs: AnchorRuns, window_size: int, doc_ids: np.ndarray
) -> np.ndarray:
    """Hash each run's tokens plus one on either side, salting document starts with `doc_ids`."""
    values = np.append(tokens.values, np.uint64(0))
    last_starts = runs.starts + runs.windows - 1
    hashes = ngram_hashes(values, window_size)
    ends = last_starts + window_size
    prev_tokens = np.where(
        runs.starts > tokens.bounds[runs.rows],
        values[runs.starts - 1],
        mix_hash(doc_ids),
    )
    next_tokens = np.where(ends < tokens.bounds[runs.rows + 1], values[ends], 0)
    return mix_hash(
        prev_tokens, hashes[runs.starts], runs.windows, hashes[last_starts], next_tokens
    ).view(np.int64)


def shared_runs(
    docs: DataFrame,
    unit: TokenUnit,
    window_size: int,
    ngram_size: int,
    compare: bool = False,
) -> DataFrame:
    """Find runs with a repeated anchor: `doc_id` and the `start` to `end` range of window starts.

    With `compare`, `varied` flags anchors whose runs differ in their own tokens or in the token
    before or after. Long runs are computed once and checkpointed; short runs are so numerous that
    scanning `docs` twice is cheaper. A skewed anchor is aggregated map-side and split by the join.
    Periodic text has one run per period; consecutive runs with the same anchor merge into one row.
    """

    def extract_runs(batch: pa.RecordBatch) -> dict:
        tokens = unit.tokens(RaggedArray.from_binary(batch["text"]))
        runs = anchor_runs(tokens, window_size, ngram_size)
        doc_ids = batch["doc_id"].to_numpy()[runs.rows]
        contexts = (
            _context_hashes(tokens, runs, window_size, doc_ids)
            if compare
            else runs.anchors
        )
        group_starts = np.flatnonzero(run_start_mask(runs.rows, runs.anchors))
        starts = (runs.starts - tokens.bounds[runs.rows])[group_starts]
        return {
            "anchor": runs.anchors[group_starts],
            "context": contexts[group_starts],
            "runs": np.diff(group_starts, append=len(doc_ids)),
            "doc_id": doc_ids[group_starts],
            "start": starts,
            "end": starts + np.add.reduceat(runs.windows, group_starts),
        }

    schema = "anchor long, context long, runs int, doc_id long, start int, end int"
    runs = map_chunks(
        docs, extract_runs, schema, size=CACHED_BYTES * np.dtype(unit.dtype).itemsize
    )
    if window_size - ngram_size + 1 >= _MANY_CHOICES:
        runs = checkpoint_as_table(runs if compare else runs.drop("context"))
    extra_aggs = (
        [F.expr("min(context) != max(context) OR max(runs) > 1 AS varied")]
        if compare
        else []
    )
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("runs").alias("runs"), *extra_aggs)
        .filter("runs > 1")
    )
    return runs.join(checkpoint(repeated_anchors.drop("runs")), "anchor").drop(
        "anchor", "context", "runs"
    )
