"""Detect verbatim and edited benchmark items in training text by seeded local alignment.

Word n-grams of the items are joined to those of the corpus. Each hit marks a candidate passage.
Smith-Waterman alignment (1981) then scores how much of the item the passage contains, allowing
for word substitutions, deletions and insertions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.llm.arrays import RaggedArray, ngram_hashes
from reticent.llm.batches import select_id_and_text, map_chunks, text_bytes
from reticent.llm.bit_filter import BitFilter
from reticent.llm.sieve import bloom_filtered_join
from reticent.llm.spans import collect_spans_by_document, merge_spans
from reticent.llm.words import lower_case, split_on_punctuation
from reticent.operators.execution import (
    SizedCheckpoint,
    checkpoint_as_table,
    checkpoint_lookup_table,
    measure,
    spread,
)
from reticent.operators.joins import fan_out_join

MATCH, MISMATCH, GAP = 2, -1, -1


def _best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local score and the item and passage end offsets where it first occurs."""
    gaps = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gaps) + gaps
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), item_end, end)
    return best


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end in `passage`.

    Only one row of the scoring matrix is stored, so the start is found by aligning backwards.
    """
    score, item_end, end = _best_cell(item, passage)
    return score, end - _best_cell(item[:item_end][::-1], passage[:end][::-1])[2], end


def _hash_words(column: pa.Array) -> RaggedArray:
    return split_on_punctuation(lower_case(column)).hashed()


def _extract_ngrams(
    words: RaggedArray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, row index and word position of every n-gram."""
    starts = words.window_starts(size)
    hashes = ngram_hashes(words.values, size)[starts.values].view(np.int64)
    rows = starts.rows
    return hashes, rows, starts.values - words.bounds[rows]


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items by `words`, keeping the lowest `item_id`; `item` is a hash of `words`."""

    def tokenize(batch: pa.RecordBatch) -> dict:
        return {
            "item_id": batch["item_id"],
            "words": _hash_words(batch["text"]).to_binary(),
        }

    texts = benchmark.select(F.col("item_id").cast("long"), text_bytes())
    return (
        map_chunks(texts, tokenize, "item_id long, words binary")
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("words"))
    )


def _build_seed_ngrams(items: DataFrame, size: int) -> DataFrame:
    """Return each item's distinct n-grams with their `first` and `last` offsets in the item."""

    def extract_seeds(batch: pa.RecordBatch) -> dict:
        words = RaggedArray.from_binary(batch["words"], np.uint64)
        seeds, rows, offsets = _extract_ngrams(words, size)
        item = batch["item"].take(rows)
        item_words = words.lengths[rows]
        return {
            "seed": seeds,
            "item": item,
            "item_words": item_words,
            "offset": offsets,
        }

    return (
        map_chunks(
            items,
            extract_seeds,
            "seed long, item long, item_words int, offset int",
            "words",
        )
        .groupBy("seed", "item", "item_words")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    )


def _filter_candidate_ngrams(
    texts: DataFrame, seeds: SizedCheckpoint, size: int
) -> DataFrame:
    """Return the corpus n-grams that may match a seed, using a bit filter of bounded size."""
    seed_filter = BitFilter.of(seeds, "seed")

    def find_candidates(batch: pa.RecordBatch) -> dict:
        ngrams, rows, positions = _extract_ngrams(_hash_words(batch["text"]), size)
        hits = np.flatnonzero(seed_filter.passes(ngrams))
        doc_ids = batch["doc_id"].take(rows[hits])
        return {"seed": ngrams[hits], "doc_id": doc_ids, "position": positions[hits]}

    return map_chunks(texts, find_candidates, "seed long, doc_id long, position int")


def _extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each span's `doc_id`, `item`, `start`, word hashes (`passage`) and their `digest`."""

    def tokenize(batch: pa.RecordBatch) -> dict:
        words = _hash_words(batch["text"]).to_binary()
        return {"doc_id": batch["doc_id"], "words": words, "spans": batch["spans"]}

    schema = "doc_id long, words binary, spans array<struct<start: int, end: int, item: long>>"
    return (
        map_chunks(
            bloom_filtered_join(texts, collect_spans_by_document(spans, "spans")),
            tokenize,
            schema,
        )
        .selectExpr("doc_id", "words", "inline(spans)")
        .withColumn(
            "passage", F.expr("substring(words, 8 * start + 1, 8 * (end - start))")
        )
        .selectExpr(
            "doc_id", "item", "start", "passage", "unhex(sha2(passage, 256)) AS digest"
        )
    )


def _align_batch(batch: pa.RecordBatch) -> dict:
    items, passages = (
        RaggedArray.from_binary(batch[name], np.uint64) for name in ("words", "passage")
    )
    alignments = np.zeros((3, len(batch)), np.int32)
    for row in range(len(batch)):
        alignments[:, row] = smith_waterman(items[row], passages[row])
    return {
        **{name: batch[name] for name in ("item", "digest", "item_id")},
        "match_start": alignments[1],
        "match_end": alignments[2],
        "alignment_score": alignments[0],
        "similarity": alignments[0] / (MATCH * items.lengths),
    }


def align_with_benchmark(
    docs: DataFrame, benchmark: DataFrame, seed_words: int = 4
) -> DataFrame:
    """Align each passage that shares a seed with an item, ignoring case and punctuation.

    Returns `doc_id`, `item_id`, the word offsets `start` and `end` in the document,
    `alignment_score`, and `similarity`, which is that score divided by the score of an exact copy.

    Seeds are not filtered by frequency. Identical passages are aligned with an item only once, so
    the cost of a seed is its distinct passages times its items, distributed across all tasks.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    items = measure(_deduplicate_items(benchmark))
    seeds = measure(_build_seed_ngrams(items.rows, seed_words))
    ngrams = _filter_candidate_ngrams(texts, seeds, seed_words)
    # Hits from a copied passage share one span. Keeping them in one task deduplicates pre-shuffle.
    if seeds.is_small:
        hits = ngrams.join(seeds.lookup, "seed")
    else:
        hits = fan_out_join(ngrams, seeds, ["seed"])
    # Pad each side by half the item's length to allow for inserted words.
    spans = hits.selectExpr(
        "doc_id",
        "item",
        "greatest(position - last - item_words div 2, 0) AS start",
        "position - first + item_words + item_words div 2 AS end",
    )
    passages = checkpoint_as_table(
        _extract_passages(texts, merge_spans(spans.distinct(), "item"))
    )
    pairs = (
        passages.select("item", "digest", "passage")
        .distinct()
        .join(items.lookup, "item")
    )
    schema = (
        "item long, digest binary, item_id long, match_start int, match_end int, "
        "alignment_score int, similarity double"
    )
    alignments = checkpoint_lookup_table(
        map_chunks(spread(pairs), _align_batch, schema, "passage")
    )
    return passages.join(alignments, ["item", "digest"]).selectExpr(
        "doc_id",
        "item_id",
        "start + match_start AS start",
        "start + match_end AS end",
        "alignment_score",
        "similarity",
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    min_words: int = 8,
    long_match_words: int = 13,
    seed_words: int = 4,
) -> DataFrame:
    """Add `contaminated` to `docs`, with the `item_id` and `similarity` of the best match, if any.

    A passage matches an item if it scores at least as high as `long_match_words` verbatim words,
    or as high as `min_words` while reaching `min_similarity`. Items shorter than `min_words`
    therefore flag nothing. Ties in similarity go to the lowest item id. Existing columns with
    these three names are replaced, and all others pass through. Text shared between items is not
    excluded, so a template of `long_match_words` words also counts as contamination; strip it from
    the items to avoid this.

    Null and empty texts on either side match nothing, and `item_id` may be null. Documents with a
    null `doc_id` are not checked or flagged; rows sharing a `doc_id` are flagged together. Empty
    `docs` returns no rows, and an empty benchmark flags nothing.
    """
    effective_words = F.col("alignment_score") / MATCH
    is_similar = (F.col("similarity") >= min_similarity) & (
        effective_words >= min_words
    )
    best_matches = (
        align_with_benchmark(docs, benchmark, seed_words)
        .filter(is_similar | (effective_words >= long_match_words))
        .groupBy("doc_id")
        .agg(F.expr("min(struct(-similarity, item_id, similarity)) AS leak"))
        .select("doc_id", "leak.item_id", "leak.similarity")
    )
    return (
        bloom_filtered_join(docs.drop("item_id", "similarity"), best_matches, "left")
        .withColumn("contaminated", F.col("similarity").isNotNull())
        .withColumn("similarity", F.coalesce("similarity", F.lit(0.0)))
    )
