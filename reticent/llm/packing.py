"""Pack documents into training sequences using first-fit decreasing within random groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.llm.arrays import RaggedArray, lengths_to_bounds, concat_ranges
from reticent.llm.batches import CHUNK_BYTES, select_id_and_text, map_chunks
from reticent.llm.tokenizer import ByteBpe

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin that fits it, and return the bin indices and offsets.

    A tournament tree stores each bin's free space in its leaves and the maximum of each subtree in
    its inner nodes, so finding a bin takes a single root-to-leaf traversal.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _split_into_pieces(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int, eos_id: int
) -> DataFrame:
    def tokenize_and_split(batch: pa.RecordBatch) -> dict:
        encoded = tokenizer.encode(RaggedArray.from_binary(batch["text"]))
        doc_tokens = encoded.lengths + 1
        counts = -(-doc_tokens // capacity)
        row = np.repeat(np.arange(len(batch)), counts)
        start = capacity * concat_ranges(0, counts)
        length = np.minimum(doc_tokens[row] - start, capacity)
        ids = RaggedArray(
            np.insert(encoded.values, encoded.bounds[1:], eos_id),
            lengths_to_bounds(length),
        )
        return {
            "doc_id": batch["doc_id"].take(row),
            "start": start,
            "length": length,
            "ids": ids.to_binary(),
            "doc_tokens": doc_tokens[row],
        }

    return map_chunks(docs, tokenize_and_split, _PIECE_SCHEMA, size=3 * CHUNK_BYTES)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    group_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each document is tokenized and terminated with `end_id`. Only documents longer than `capacity`
    are split, into full sequences and a remainder. Pieces are hash-partitioned with `seed` into
    groups of about `group_bytes` of text, so long documents and large sources are distributed
    across all groups. Each group is packed independently, longest piece first. The tokens go
    through a single shuffle.

    A piece has `doc_id`, `start` and `length` within its document, `ids` as little-endian
    unsigned 32-bit integers, `doc_tokens`, and its `sequence_id` and `offset` in that sequence.
    Sequence ids are unique but not consecutive.

    Null or empty text is encoded as just `end_id`. Every row is packed, even if its `doc_id` is
    null or duplicated. Ties in length are broken by `doc_id` and `start`, so the result does not
    depend on partitioning. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = ByteBpe(tokenizer_path)
    id_type = tokenizer.id_type
    if capacity < 1 or not 0 <= end_id <= np.iinfo(id_type).max:
        raise ValueError("capacity must be positive, and end_id an id of the tokenizer")
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    num_groups = (docs.agg(F.sum(row_bytes)).first()[0] or 0) // group_bytes + 1

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "ids")]
        pieces = group.sort_by([("length", "descending"), *tie_breakers])
        bins, offsets = first_fit(pieces["length"].to_pylist(), capacity)
        ids = RaggedArray.from_binary(pieces["ids"], id_type)
        packed_cols = {
            "ids": RaggedArray(ids.values.astype("<u4"), ids.bounds).to_binary(),
            "sequence_id": (group["group"][0].as_py() << 32) + np.array(bins, np.int64),
            "offset": np.array(offsets, np.int64),
        }
        passthrough_cols = {
            name: pieces[name] for name in ("doc_id", "start", "length", "doc_tokens")
        }
        return pa.table(passthrough_cols | packed_cols)

    return (
        _split_into_pieces(select_id_and_text(docs), tokenizer, capacity, end_id)
        .withColumn(
            "group",
            F.expr(f"pmod(xxhash64({seed:d}, doc_id, start, ids), {num_groups})"),
        )
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def build_training_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into `sequence_id`, `n_tokens`, `piece_offsets` and padded `ids`.

    Each sequence is padded to `capacity` with `pad_id`, unless its length is a power of two.
    """
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {capacity:d} - n_tokens))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").cast("int").alias("n_tokens"),
            F.expr("sort_array(collect_list(offset)) AS piece_offsets"),
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        )
        .withColumn(
            "ids", F.expr(f"if(bit_count(n_tokens) = 1, ids, concat(ids, {padding}))")
        )
    )
