"""Merge and remove half-open `[start, end)` spans of a document's bytes or words."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reticent.llm.arrays import RaggedArray, lengths_to_bounds
from reticent.llm.batches import iter_chunks, text_bytes
from reticent.llm.sieve import bloom_filtered_join
from reticent.llm.words import split_on_whitespace


@dataclass(frozen=True)
class TokenUnit:
    """The unit in which spans are measured.

    `tokens` converts texts to tokens of `dtype`, and `offsets` maps token positions to byte
    offsets.
    """

    tokens: Callable[[RaggedArray], RaggedArray]
    offsets: Callable[[RaggedArray, np.ndarray, np.ndarray], np.ndarray]
    dtype: type


def _byte_offsets(
    texts: RaggedArray, rows: np.ndarray, places: np.ndarray
) -> np.ndarray:
    return texts.bounds[rows] + np.minimum(places, texts.lengths[rows])


def _word_offsets(
    texts: RaggedArray, rows: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Map word positions to start offsets in `texts.values`, clamped to the end of each row."""
    words = split_on_whitespace(texts)
    word_indices = words.bounds[rows] + places
    starts = np.append(words.starts, 0).take(word_indices, mode="clip")
    return np.where(
        word_indices < words.bounds[rows + 1], starts, texts.bounds[rows + 1]
    )


BYTES = TokenUnit(lambda texts: texts, _byte_offsets, np.uint8)
WORDS = TokenUnit(
    lambda texts: split_on_whitespace(texts).hashed(), _word_offsets, np.uint64
)


def merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans that have the same `doc_id` and `group_cols` values."""
    keys = ["doc_id", *group_cols]
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*keys, "start", "end")
        .repartition("doc_id")
        .withColumn(
            "opening",
            F.when(F.col("start") <= prev_max_end, None).otherwise(F.col("start")),
        )
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )


def collect_spans_by_document(spans: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's spans into a sorted array column named `output_col`."""
    extra_cols = [
        column for column in spans.columns if column not in ("doc_id", "start", "end")
    ]
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end", *extra_cols)))
    return spans.groupBy("doc_id").agg(sorted_spans.alias(output_col))


def _strip_spans(column: pa.Array, spans: pa.Array, unit: TokenUnit) -> pa.Array:
    """Remove the tokens covered by `spans` from each text. Spans must be sorted and disjoint."""
    texts = RaggedArray.from_binary(column)
    flat_spans = spans.flatten()
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    positions = np.stack(
        [flat_spans.field(name).to_numpy() for name in ("start", "end")]
    )
    starts, ends = unit.offsets(texts, rows, positions)
    segment_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=texts.bounds[-1]
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    cumulative_removed = lengths_to_bounds(ends - starts)[
        np.searchsorted(rows, np.arange(len(texts) + 1))
    ]
    return RaggedArray(
        texts.values[keep_mask], texts.bounds - cumulative_removed
    ).to_binary()


def remove_spans(docs: DataFrame, spans: DataFrame, unit: TokenUnit) -> DataFrame:
    """Remove `spans` from each document's text.

    Adds `removed_spans` (the merged spans), `n_removed` (their total length) and `kept_bytes`
    (the remaining text).

    Removing a word also removes its trailing whitespace. Only texts with spans to remove are sent
    to Python, and texts are shuffled only if there are too many spans to broadcast.
    """

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        stripped_chunks = [
            _strip_spans(texts[chunk], span_lists[chunk], unit)
            for chunk in iter_chunks(texts)
        ]
        return pa.chunked_array(stripped_chunks, pa.binary()).combine_chunks()

    spans_by_doc = collect_spans_by_document(merge_spans(spans), "removed_spans")
    removed_spans = F.col("removed_spans")
    has_spans = F.size(removed_spans) > 0
    # Mark the UDF nondeterministic so a downstream filter does not inline it and run it twice.
    stripped_text = strip_spans_udf.asNondeterministic()(
        F.when(has_spans, text_bytes()), removed_spans
    )
    return (
        bloom_filtered_join(docs.drop("removed_spans"), spans_by_doc, "left")
        # Use empty arrays, since passing consecutive null lists to Python takes quadratic time.
        .withColumn("removed_spans", F.coalesce(removed_spans, F.array()))
        .withColumn(
            "kept_bytes", F.when(has_spans, stripped_text).otherwise(text_bytes())
        )
        .withColumn(
            "n_removed",
            F.expr("reduce(removed_spans, 0L, (n, s) -> n + s.end - s.start)"),
        )
    )
