"""Remove repeated windows using a depth-limited radix sort of the corpus's suffixes.

A full suffix array sorts entire suffixes, but a window is repeated if and only if its suffix ties
with another over the window length. Suffixes are therefore sorted most significant digit first
and only to that depth. The groups still tied at the end are the repeated windows.

To distribute the sort, suffixes are first partitioned into buckets by their window's anchor. Ties
never cross buckets, the suffixes of a run are shuffled as one string, and single-run buckets are
skipped. Identical runs would tie in every pass, so they are deduplicated before sorting.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.llm.anchors import CACHED_BYTES, anchor_runs, shared_runs
from reticent.llm.arrays import (
    RaggedArray,
    run_start_mask,
    sliding_uint64,
    concat_ranges,
)
from reticent.llm.batches import select_id_and_text, map_chunks
from reticent.llm.sieve import bloom_filtered_join
from reticent.llm.spans import (
    BYTES,
    TokenUnit,
    collect_spans_by_document,
    merge_spans,
    remove_spans,
)
from reticent.operators.execution import (
    checkpoint_as_table,
    checkpoint_lookup_table,
    measure,
    releasing_shuffles,
)

_PASSAGE_SCHEMA = "doc_id long, start int, tokens binary"

# Runs shrink by roughly this factor each time an oversized bucket is repartitioned.
_NARROWING_FACTOR = 8


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> RaggedArray:
    """Radix sort each bucket's suffixes on their first `depth` bytes and return the tied groups.

    `starts` holds offsets into `data` and must be grouped by bucket. Each digit is eight bytes.
    A pass reorders only the groups that it splits, and singleton groups are pruned.
    """
    digits_by_offset = sliding_uint64(data).byteswap()
    suffixes = starts.copy()
    is_group_start = run_start_mask(buckets)
    for offset in range(0, depth, 8):
        digits = digits_by_offset[offset:].take(suffixes)
        if depth - offset < 8:
            digits >>= 8 * (offset + 8 - depth)
        mismatches = np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        if len(mismatches):
            bounds = np.flatnonzero(np.append(is_group_start, True))
            split_groups = np.searchsorted(bounds, mismatches) - 1
            split_groups = split_groups[run_start_mask(split_groups)]
            sizes = bounds[split_groups + 1] - bounds[split_groups]
            members = concat_ranges(bounds[split_groups], sizes)
            order = members[
                np.lexsort((digits[members], np.repeat(split_groups, sizes)))
            ]
            suffixes[members] = suffixes[order]
            is_group_start[members] |= run_start_mask(digits[order])
        is_singleton = is_group_start & np.append(is_group_start, True)[1:]
        if offset + 8 >= depth or 8 * np.count_nonzero(is_singleton) > len(
            is_singleton
        ):
            suffixes = suffixes[~is_singleton]
            is_group_start = is_group_start[~is_singleton]
    return RaggedArray(suffixes, np.flatnonzero(np.append(is_group_start, True)))


def _find_candidate_passages(
    docs: DataFrame, unit: TokenUnit, window: int, anchor_size: int
) -> DataFrame:
    """Return the passages that contain all potentially repeated windows."""

    def slice_passages(batch: pa.RecordBatch) -> dict:
        tokens = unit.tokens(RaggedArray.from_binary(batch["text"]))
        rows = batch["shared"].value_parent_indices().to_numpy()
        spans = batch["shared"].flatten()
        starts = np.minimum(spans.field("start").to_numpy(), tokens.lengths[rows])
        ends = np.minimum(
            spans.field("end").to_numpy() + window - 1, tokens.lengths[rows]
        )
        return {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "tokens": tokens.cut(
                tokens.bounds[rows] + starts, ends - starts
            ).to_binary(),
        }

    shared_spans = collect_spans_by_document(
        merge_spans(shared_runs(docs, unit, window, anchor_size)), "shared"
    )
    return map_chunks(
        bloom_filtered_join(docs, shared_spans), slice_passages, _PASSAGE_SCHEMA
    )


def _split_into_bucketed_runs(
    passages: DataFrame, unit: TokenUnit, window: int, anchor_size: int
) -> DataFrame:
    """Split passages into anchor runs, returning the tokens and `bucket` of each run."""

    def split_passages(batch: pa.RecordBatch) -> dict:
        tokens = RaggedArray.from_binary(batch["tokens"], unit.dtype)
        runs = anchor_runs(tokens, window, anchor_size)
        starts = runs.starts - tokens.bounds[runs.rows]
        # Periodic text yields one run per period, so combine runs with the same anchor.
        group_starts = np.flatnonzero(
            run_start_mask(
                runs.rows, runs.anchors, starts // (window - anchor_size + 1)
            )
        )
        lengths = np.add.reduceat(runs.windows, group_starts) + window - 1
        return {
            "bucket": runs.anchors[group_starts],
            "is_periodic": np.diff(group_starts, append=len(starts)) > 1,
            "doc_id": batch["doc_id"].take(runs.rows[group_starts]),
            "start": batch["start"].to_numpy()[runs.rows[group_starts]]
            + starts[group_starts],
            "tokens": tokens.cut(runs.starts[group_starts], lengths).to_binary(),
        }

    schema = f"bucket long, is_periodic boolean, {_PASSAGE_SCHEMA}"
    return map_chunks(passages, split_passages, schema, "tokens", CACHED_BYTES)


def _split_duplicate_runs(
    runs: pa.RecordBatch, keep_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the runs that need sorting and of the exact duplicates.

    `runs` must contain complete buckets. Identical runs are represented by their first occurrence.
    If that is the only run left in its bucket, it needs sorting only if it is periodic: windows
    around a single anchor occurrence each contain it at a different offset, so they cannot tie.
    """
    content_ids = runs["tokens"].dictionary_encode().indices.to_numpy()
    doc_ids = runs["doc_id"].to_numpy()
    starts = runs["start"].to_numpy()
    order = np.lexsort((starts, doc_ids, content_ids))
    first_rows = order[run_start_mask(content_ids[order])]
    is_later = (doc_ids != doc_ids[first_rows][content_ids]) | (
        starts != starts[first_rows][content_ids]
    )
    is_duplicate = (
        is_later if keep_first else np.isin(content_ids, content_ids[is_later])
    )

    distinct_rows = np.sort(first_rows)
    is_bucket_start = run_start_mask(runs["bucket"].to_numpy()[distinct_rows])
    is_singleton = is_bucket_start & np.append(is_bucket_start, True)[1:]
    is_periodic = runs["is_periodic"].to_numpy(zero_copy_only=False)[distinct_rows]
    return distinct_rows[is_periodic | ~is_singleton], np.flatnonzero(is_duplicate)


def _find_repeats_in_buckets(
    runs: DataFrame, unit: TokenUnit, window: int, keep_first: bool
) -> DataFrame:
    """Return the spans covered by repeated windows within each bucket."""

    def find_tied_spans(batch: pa.RecordBatch) -> dict:
        tokens = RaggedArray.from_binary(batch["tokens"], unit.dtype)
        token_size = tokens.values.itemsize
        starts = tokens.window_starts(window)
        buckets = np.repeat(batch["bucket"].to_numpy(), starts.lengths)
        data = tokens.values.view(np.uint8)
        groups = find_tied_suffixes(
            data, token_size * starts.values, buckets, token_size * window
        )

        tied_starts = groups.values // token_size
        token_rows = tokens.rows
        shifts = batch["start"].to_numpy() - tokens.bounds[:-1]
        doc_ranks = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)[1]
        positions = ((doc_ranks << 32) + shifts)[token_rows[tied_starts]] + tied_starts
        first_positions = np.repeat(
            np.minimum.reduceat(positions, groups.bounds[:-1]), groups.lengths
        )
        if not keep_first:
            positions = np.repeat(
                np.maximum.reduceat(positions, groups.bounds[:-1]), groups.lengths
            )
        repeat_starts = np.sort(tied_starts[positions > first_positions])

        first_indices = np.flatnonzero(
            run_start_mask(
                token_rows[repeat_starts], repeat_starts - np.arange(len(repeat_starts))
            )
        )
        rows = token_rows[repeat_starts[first_indices]]
        span_starts = repeat_starts[first_indices] + shifts[rows]
        return {
            "doc_id": batch["doc_id"].take(rows),
            "start": span_starts,
            "end": span_starts
            + np.diff(first_indices, append=len(repeat_starts))
            + window
            - 1,
        }

    def find_batch_repeats(batch: pa.RecordBatch) -> dict:
        rows_to_sort, duplicate_rows = _split_duplicate_runs(batch, keep_first)
        starts = batch["start"].to_numpy()[duplicate_rows]
        duplicate_spans = {
            "doc_id": batch["doc_id"].to_numpy()[duplicate_rows],
            "start": starts,
            "end": starts
            + RaggedArray.from_binary(batch["tokens"], unit.dtype).lengths[
                duplicate_rows
            ],
        }
        tied_spans = find_tied_spans(batch.take(rows_to_sort))
        return {
            name: np.concatenate((duplicate_spans[name], tied_spans[name]))
            for name in duplicate_spans
        }

    schema = "doc_id long, start int, end int"
    return map_chunks(
        runs, find_batch_repeats, schema, "tokens", 4 * CACHED_BYTES, key="bucket"
    )


def _deduplicate_runs(
    runs: DataFrame, unit: TokenUnit, keep_first: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct run and the spans of the duplicate runs."""
    runs = runs.withColumn("place", F.struct("doc_id", "start"))
    distinct_runs = checkpoint_as_table(
        runs.groupBy("tokens").agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        )
    )
    num_tokens = F.expr(f"length(tokens) div {np.dtype(unit.dtype).itemsize}")
    duplicate_spans = (
        runs.join(
            checkpoint_lookup_table(distinct_runs.filter("first < last")), "tokens"
        )
        .filter("first < place" if keep_first else "true")
        .select(
            "doc_id", "start", (F.col("start") + num_tokens).cast("int").alias("end")
        )
    )
    return distinct_runs.select("first.*", "tokens"), duplicate_spans


def find_repeated_windows(
    docs: DataFrame,
    window: int = 400,
    unit: TokenUnit = BYTES,
    keep_first: bool = False,
    bucket_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Return the spans (`doc_id`, `start`, `end`) that cover exactly the repeated windows.

    No task sorts a bucket larger than `bucket_bytes`. The runs in an oversized bucket are
    deduplicated and repartitioned using longer anchors. This ends at the latest when the anchor
    spans the whole window, since deduplication then leaves nothing to sort.
    """
    if window < 1:
        raise ValueError("window must be positive")
    anchor_size = max(window // 4, 1)
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    passages = checkpoint_as_table(
        _find_candidate_passages(texts, unit, window, anchor_size)
    )
    runs_to_sort, spans = [], []
    while True:
        runs = _split_into_bucketed_runs(passages, unit, window, anchor_size)
        bucket_sizes = runs.groupBy("bucket").agg(
            F.sum(F.length("tokens")).alias("size")
        )
        oversized_buckets = measure(
            bucket_sizes.filter(F.col("size") > bucket_bytes).select("bucket")
        )
        if not oversized_buckets.count:
            runs_to_sort.append(runs)
            break
        runs_to_sort.append(runs.join(oversized_buckets.lookup, "bucket", "left_anti"))
        overflow_runs = runs.join(oversized_buckets.lookup, "bucket", "left_semi")
        passages, duplicate_spans = _deduplicate_runs(
            checkpoint_as_table(overflow_runs), unit, keep_first
        )
        spans.append(duplicate_spans)
        if anchor_size == window:
            break
        anchor_size = window - (window - anchor_size) // _NARROWING_FACTOR
    tied_spans = _find_repeats_in_buckets(
        reduce(DataFrame.unionByName, runs_to_sort), unit, window, keep_first
    )
    return reduce(DataFrame.unionByName, spans, tied_spans)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 400,
    unit: TokenUnit = BYTES,
    keep_first: bool = False,
    bucket_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Remove every sequence of `window` tokens that also occurs at another position.

    Tokens are bytes by default, or 64-bit word hashes with `WORDS`. With `keep_first`, a window
    is removed only if it also occurs in a smaller `doc_id` or earlier in the same text. Windows
    may overlap, never cross documents, and are matched against the original input. Adds the
    columns from `remove_spans`, replacing any with the same names; other columns pass through.

    Null text is treated as empty, and texts shorter than the window are unchanged. Rows with a
    null `doc_id` are excluded from matching. Rows that share a `doc_id` count as one document
    rather than as duplicates, and have the same spans removed. Empty input gives empty output.
    """
    with releasing_shuffles(docs.sparkSession):
        spans = find_repeated_windows(docs, window, unit, keep_first, bucket_bytes)
        return remove_spans(docs, spans, unit)
