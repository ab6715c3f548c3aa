"""Remove repeated passages using a word-level suffix tree built one subtree at a time.

Suffixes are partitioned by prefix, and the prefix of an oversized group is extended until the
group fits in memory (Mansour, Allam, Skiadopoulos and Kalnis 2011). Each group is a subtree. An
internal node is a word sequence with multiple continuations, so a deep node is a maximal repeat:
its earliest leaf is the original, and the other children duplicate it up to the node's depth.

Only suffixes where a maximal repeat can start or end become leaves. A window with a unique anchor
cannot repeat. If all runs of an anchor are identical, including the preceding and following word,
their windows only continue a repeat that started earlier. Each leaf's text therefore extends
through such runs, up to the window before the next leaf, so even a duplicated book needs only a
few leaves. Periodic text needs leaves for one period only, since the rest are local repeats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.llm.anchors import shared_runs
from reticent.llm.arrays import (
    RaggedArray,
    run_start_mask,
    ngram_hashes,
    mix_hash,
    concat_ranges,
)
from reticent.llm.batches import CHUNK_BYTES, select_id_and_text, map_chunks
from reticent.llm.bit_filter import BitFilter
from reticent.llm.spans import (
    WORDS,
    collect_spans_by_document,
    merge_spans,
    remove_spans,
)
from reticent.llm.words import split_on_whitespace
from reticent.operators.execution import (
    checkpoint,
    checkpoint_as_table,
    checkpoint_lookup_table,
    measure,
    releasing_shuffles,
)

_REPEAT_COLUMNS = ("doc_id", "start", "end", "source_id", "source_start")
_SPAN_SCHEMA = "doc_id long, start int, end int"
_PASSAGE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "leaves": pa.int32(),
        "text": pa.binary(),
    }
)

# Approximate number of suffixes sampled to estimate the size of a group at the size limit.
_SAMPLES_PER_GROUP = 256

Position = tuple[int, int]


@dataclass
class Node:
    """An internal node `depth` words below the root, storing each child's earliest position."""

    depth: int
    children: list[Position]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the longest common prefix length in words. Each word must be followed by one space."""
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size], "big") ^ int.from_bytes(right[:size], "big")
    return left.count(b" ", 0, size - (diff_bits.bit_length() + 7) // 8)


def iter_deep_nodes(
    leaves: Sequence[tuple[bytes, Position]], min_depth: int
) -> Iterator[Node]:
    """Build a tree from sorted suffixes, yielding nodes at least `min_depth` deep in post-order."""
    stack: list[Node] = []
    for (suffix, position), (next_suffix, _) in zip_longest(
        leaves, leaves[1:], fillvalue=(b"", None)
    ):
        lcp_length = _common_prefix_length(suffix, next_suffix)
        while stack and stack[-1].depth > lcp_length:
            node = stack.pop()
            node.children.append(position)
            position = min(node.children)
            yield node
        if stack and stack[-1].depth == lcp_length:
            stack[-1].children.append(position)
        elif lcp_length >= min_depth:
            stack.append(Node(lcp_length, [position]))


def _collapse_periodic_passages(passages: pa.RecordBatch, min_words: int) -> dict:
    """Split out segments whose leaves repeat those `period` words earlier in the same passage.

    Periodic segments need no suffix tree, so their text is dropped. Other segments have a period
    of 0. The last leaf of a passage is always kept because it may extend beyond its window.
    """
    words = split_on_whitespace(RaggedArray.from_binary(passages["text"]))
    leaf_counts = passages["leaves"].to_numpy()
    rows = np.repeat(np.arange(len(passages)), leaf_counts)
    offsets = concat_ranges(0, leaf_counts)
    leaf_starts = words.bounds[rows] + offsets
    is_last = offsets + 1 == leaf_counts[rows]
    window_hashes = ngram_hashes(words.hashed().values, min_words)[leaf_starts]
    order = np.argsort(window_hashes, kind="stable")
    periods = np.zeros_like(rows)
    periods[order] = np.where(
        run_start_mask(window_hashes[order], rows[order]), 0, np.diff(order, prepend=0)
    )
    periods[is_last] = 0

    first_leaves = np.flatnonzero(run_start_mask(rows, periods))
    leaves_per_segment = np.diff(first_leaves, append=len(rows))
    last_leaves = first_leaves + leaves_per_segment - 1
    segment_ends = np.where(
        is_last[last_leaves],
        words.bounds[rows[last_leaves] + 1],
        leaf_starts[last_leaves] + min_words,
    )
    byte_starts = words.starts[leaf_starts[first_leaves]]
    byte_lengths = np.where(
        periods[first_leaves] == 0, words.ends[segment_ends - 1] + 1 - byte_starts, 0
    )
    return {
        "doc_id": passages["doc_id"].take(rows[first_leaves]),
        "start": passages["start"].to_numpy()[rows[first_leaves]]
        + offsets[first_leaves],
        "leaves": leaves_per_segment,
        "text": words.texts.cut(byte_starts, byte_lengths).to_binary(),
        "period": periods[first_leaves],
    }


def _extract_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Extract candidate passages, with each word followed by a single space.

    The `leaves` column is the number of leading suffixes that become suffix tree leaves.
    """

    def slice_passages(batch: pa.RecordBatch) -> dict:
        passages = []
        for doc in batch.to_pylist():
            if not any(run["varied"] for run in doc["shared"]):
                continue
            words = doc["text"].split()
            continuation_ends = {
                run["start"]: run["end"] for run in doc["shared"] if not run["varied"]
            }
            for start, end, is_varied in map(dict.values, doc["shared"]):
                if is_varied and end + min_words - 1 <= len(words):
                    text = (
                        b" ".join(
                            words[
                                start : continuation_ends.get(end, end) + min_words - 1
                            ]
                        )
                        + b" "
                    )
                    passages.append((doc["doc_id"], start, end - start, text))
        return _collapse_periodic_passages(
            pa.RecordBatch.from_struct_array(pa.array(passages, _PASSAGE_TYPE)),
            min_words,
        )

    runs = shared_runs(docs, WORDS, min_words, max(min_words // 2, 1), compare=True)
    docs_with_runs = docs.join(
        collect_spans_by_document(merge_spans(runs, "varied"), "shared"), "doc_id"
    )
    return map_chunks(
        docs_with_runs,
        slice_passages,
        "doc_id long, start int, leaves int, text binary, period int",
    )


class _Leaves:
    """The leaf suffixes of a batch of passages. Each passage's last leaf extends to its end.

    `prefixes` has one hash column per prefix length: 1, 2, 4, ... words, up to exactly `min_words`
    so that any deep node split across partitions is detected. The last column covers one more
    word, which determines the rest of the leaf: all suffixes with that prefix are equal.
    """

    def __init__(self, passages: pa.RecordBatch, min_words: int):
        words = split_on_whitespace(RaggedArray.from_binary(passages["text"]))
        leaf_counts = passages["leaves"].to_numpy()
        hashes = words.hashed().values
        rows = np.repeat(np.arange(len(passages)), leaf_counts)
        offsets = concat_ranges(0, leaf_counts)
        leaf_starts = words.bounds[rows] + offsets
        leaf_ends = np.where(
            offsets + 1 == leaf_counts[rows],
            words.bounds[rows + 1],
            leaf_starts + min_words,
        )
        prefix_lengths = [
            2**power for power in range((min_words - 1).bit_length())
        ] + [min_words]
        prefixes = [
            ngram_hashes(hashes, length)[leaf_starts] for length in prefix_lengths
        ]
        window_ends = leaf_starts + min_words
        next_hashes = np.where(
            window_ends < leaf_ends, hashes.take(window_ends, mode="clip"), 0
        )

        self.prefixes = np.column_stack(
            (*prefixes, mix_hash(prefixes[-1], next_hashes))
        ).view(np.int64)
        self.doc_ids = passages["doc_id"].to_numpy()[rows]
        self.starts = passages["start"].to_numpy()[rows] + offsets
        self.depths = leaf_ends - leaf_starts
        self.sizes = words.ends[leaf_ends - 1] + 1 - words.starts[leaf_starts]
        self._text = words.texts.values
        self._offsets = words.starts[leaf_starts]

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        text = self._text.tobytes()
        starts = self._offsets[indices]
        ends = starts + self.sizes[indices]
        return [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


@dataclass(frozen=True)
class _PrefixPartitioner:
    """Partitions suffixes by their shortest prefix that is not in the `overfull` filter.

    False positives are harmless: the prefix is extended consistently for all of its suffixes.
    """

    min_words: int
    overfull: BitFilter

    def _lengthened(self, leaves: _Leaves) -> np.ndarray:
        return np.logical_and.accumulate(self.overfull.passes(leaves.prefixes), axis=1)

    def subtree_leaves(self, passages: pa.RecordBatch) -> dict:
        leaves = _Leaves(passages, self.min_words)
        is_extended = self._lengthened(leaves)
        indices = np.flatnonzero(~is_extended[:, -1])
        return {
            "prefix": leaves.prefixes[indices, is_extended[indices].sum(axis=1)],
            "doc_id": leaves.doc_ids[indices],
            "start": leaves.starts[indices],
            "suffix": leaves.spelled(indices),
        }

    def trunk_leaves(self, passages: pa.RecordBatch) -> dict:
        """Return the leaves under each deep `node` that lies above the partitioned subtrees."""
        leaves = _Leaves(passages, self.min_words)
        indices, is_full_suffix = np.nonzero(self._lengthened(leaves)[:, -2:])
        return {
            "node": leaves.prefixes[indices, is_full_suffix - 2],
            "doc_id": leaves.doc_ids[indices],
            "start": leaves.starts[indices],
            "end": leaves.starts[indices]
            + np.where(is_full_suffix, leaves.depths[indices], self.min_words),
        }


def _build_partitioner(
    passages: DataFrame, min_words: int, group_bytes: int
) -> _PrefixPartitioner:
    """Build a partitioner from a size-weighted sample of suffixes.

    Group sizes for all prefix lengths are estimated in a single pass.
    """
    sample_interval = group_bytes // _SAMPLES_PER_GROUP + 1

    def sample_prefixes(batch: pa.RecordBatch) -> dict:
        leaves = _Leaves(batch, min_words)
        is_sampled = (mix_hash(leaves.doc_ids, leaves.starts) % sample_interval).view(
            np.int64
        ) < leaves.sizes
        sizes = np.repeat(
            np.maximum(leaves.sizes[is_sampled], sample_interval),
            leaves.prefixes.shape[1],
        )
        return {"prefix": leaves.prefixes[is_sampled].ravel(), "size": sizes}

    sampled = map_chunks(passages, sample_prefixes, "prefix long, size long")
    group_sizes = sampled.groupBy("prefix").agg(F.sum("size").alias("size"))
    oversized_groups = measure(group_sizes.filter(F.col("size") > group_bytes))
    return _PrefixPartitioner(min_words, BitFilter.of(oversized_groups, "prefix"))


def _find_oversized_node_repeats(leaves: DataFrame) -> DataFrame:
    """Use an aggregation to find the repeats under deep nodes too large for a single task."""
    positioned_leaves = checkpoint(leaves).withColumn(
        "place", F.struct("doc_id", "start")
    )
    first_occurrences = positioned_leaves.groupBy("node").agg(
        F.min("place").alias("source")
    )
    return (
        positioned_leaves.join(checkpoint_lookup_table(first_occurrences), "node")
        .filter("source < place")
        .select("doc_id", "start", "end", "source.doc_id", "source.start")
        .toDF(*_REPEAT_COLUMNS)
    )


def find_repeats(
    docs: DataFrame, min_words: int = 20, group_bytes: int = 8 * 2**20
) -> DataFrame:
    """Find passages of at least `min_words` words that duplicate an earlier passage.

    Each row means that words `start` to `end` of `doc_id` also occur at `source_start` in
    `source_id`. Spans may overlap; together they cover every window with an earlier occurrence.
    Each subtree built by a task is limited to roughly `group_bytes` of suffixes.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")

    def find_subtree_repeats(subtrees: pa.RecordBatch) -> dict:
        leaves = subtrees.sort_by("suffix").to_pydict()
        positions = zip(leaves["doc_id"], leaves["start"])
        repeats = []
        for node in iter_deep_nodes(list(zip(leaves["suffix"], positions)), min_words):
            source = min(node.children)
            duplicates = (position for position in node.children if position != source)
            repeats += [
                (doc_id, start, start + node.depth, *source)
                for doc_id, start in duplicates
            ]
        return dict(zip_longest(_REPEAT_COLUMNS, zip(*repeats), fillvalue=()))

    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    segments = checkpoint_as_table(_extract_passages(texts, min_words))
    periodic_repeats = segments.filter("period > 0").selectExpr(
        "doc_id",
        "start",
        f"start + leaves + {min_words - 1}",
        "doc_id",
        "start - period",
    )
    passages = segments.filter("period = 0").drop("period")
    partitioner = _build_partitioner(passages, min_words, group_bytes)
    oversized_node_leaves = map_chunks(
        passages, partitioner.trunk_leaves, f"node long, {_SPAN_SCHEMA}"
    )
    leaf_schema = "prefix long, doc_id long, start int, suffix binary"
    leaves = map_chunks(
        passages, partitioner.subtree_leaves, leaf_schema, size=CHUNK_BYTES // 4
    )
    repeat_schema = f"{_SPAN_SCHEMA}, source_id long, source_start int"
    subtree_repeats = map_chunks(
        leaves, find_subtree_repeats, repeat_schema, "suffix", key="prefix"
    )
    return subtree_repeats.union(
        _find_oversized_node_repeats(oversized_node_leaves)
    ).union(periodic_repeats)


def remove_repeats(
    docs: DataFrame, min_words: int = 20, group_bytes: int = 8 * 2**20
) -> DataFrame:
    """Remove every passage of at least `min_words` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared without normalization. An earlier occurrence
    is one in a smaller `doc_id` or earlier in the same text, based on the original input. Adds the
    columns from `remove_spans`, replacing any with the same names; other columns pass through.

    Null text is treated as empty, and texts shorter than `min_words` are unchanged. Rows with a
    null `doc_id` are excluded from matching. Rows that share a `doc_id` count as one document
    rather than as duplicates, and have the same spans removed. Empty input gives empty output.
    """
    with releasing_shuffles(docs.sparkSession):
        return remove_spans(docs, find_repeats(docs, min_words, group_bytes), WORDS)
