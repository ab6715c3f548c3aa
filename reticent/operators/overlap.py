"""Exact set overlap and similarity joins over distinct (`set_id`, `element`) rows.

A self-join on `element` pairs all sets that contain it, which is infeasible once one element
appears in a third of the sets. These functions generate candidate pairs from rare elements only.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.functions.sets import set_fingerprint
from reticent.operators.execution import (
    SizedCheckpoint,
    checkpoint,
    run_concurrently,
    measure,
    get_parallelism,
)
from reticent.operators.joins import fan_out_join, null_safe_join, union_by_name
from reticent.operators.ordering import with_row_number

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An element is rare if it is in at most this many sets.
RARE_DEGREE = 32

# A task compares two blocks of this many sets, processing the same number of elements at a time.
SETS_PER_BLOCK = 1024


def find_canonical_sets(members: DataFrame) -> DataFrame:
    """Return each `set_id` with its `size` and `first_copy`, the lowest ID among identical sets."""
    fingerprints = checkpoint(
        members.groupBy("set_id").agg(set_fingerprint("element").alias("content"))
    )
    canonical_ids = fingerprints.groupBy("content").agg(
        F.expr("min(set_id) AS first_copy")
    )
    return null_safe_join(fingerprints, canonical_ids, ["content"]).select(
        "set_id", "content.size", "first_copy"
    )


def deduplicate_sets(members: DataFrame, canonical_map: DataFrame) -> DataFrame:
    """Return the members and `size` of each canonical set identified by `find_canonical_sets`."""
    return members.join(
        canonical_map.filter("set_id = first_copy").drop("first_copy"), "set_id"
    )


def _with_degree(members: DataFrame) -> DataFrame:
    degrees = members.groupBy("element").agg(F.expr("count(1) AS degree"))
    return null_safe_join(members, degrees, ["element"])


def _count_shared_elements(members: DataFrame) -> DataFrame:
    members_a = members.selectExpr("element", "set_id AS a")
    members_b = members.selectExpr("element", "set_id AS b")
    return (
        members_a.join(members_b, "element").filter("a > b").groupBy("a", "b").count()
    )


def _map_candidates_to_cores(candidates: DataFrame, cores: DataFrame) -> DataFrame:
    """Map candidate pairs to canonical cores, resolving those with identical or missing cores."""
    with_cores = candidates.join(cores.toDF("a", "size", "core_a"), "a", "left").join(
        cores.selectExpr("set_id AS b", "first_copy AS core_b"), "b", "left"
    )
    core_candidates = with_cores.selectExpr(
        "set_id",
        "if(core_a <> core_b, greatest(core_a, core_b), NULL) AS a",
        "if(core_a <> core_b, least(core_a, core_b), NULL) AS b",
        "shared + if(core_a = core_b, size, 0) AS shared",
    )
    duplicate_cores = cores.filter("set_id <> first_copy").selectExpr(
        "set_id", "size AS shared"
    )
    grouped = union_by_name(core_candidates, duplicate_cores).groupBy(
        "set_id", "a", "b"
    )
    return grouped.agg(F.expr("max(shared) AS shared"))


def _iter_tile_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches into bounded chunks, each holding one tile's elements or candidates."""
    for batch in batches:
        keys = np.column_stack(
            [batch[name] for name in ("block_a", "block_b", "is_lead")]
        )
        is_chunk_start = np.diff(keys, axis=0, prepend=-1).any(axis=1)
        is_chunk_start[::SETS_PER_BLOCK] = True
        for start, end in pairwise([*np.flatnonzero(is_chunk_start), len(batch)]):
            yield tuple(keys[start, :2]), batch[start:end]


def _build_incidence_matrix(slots: pa.Array, block_sets: int) -> np.ndarray:
    """Build a binary membership matrix with a row per element and a column per set in the block."""
    matrix = np.zeros((len(slots), block_sets), np.float32)
    matrix[slots.value_parent_indices(), slots.flatten()] = 1
    return matrix


def _compare_tiles(
    block_sets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the overlaps for each pair of blocks, yielding one maximum per set and candidate."""
    for (block_a, block_b), chunks in groupby(
        _iter_tile_chunks(batches), lambda item: item[0]
    ):
        overlaps = np.zeros((block_sets, block_sets))
        for _, chunk in chunks:
            if chunk["is_lead"][0].as_py():
                core_overlaps = overlaps[
                    chunk["slots_a"].flatten(), chunk["slots_b"].flatten()
                ]
                total_overlaps = chunk["shared"].to_numpy() + core_overlaps.astype(
                    np.int64
                )
                nulls = pa.nulls(len(chunk), pa.int64())
                yield pa.record_batch(
                    {
                        "set_id": chunk["set_id"],
                        "place": nulls,
                        "shared": total_overlaps,
                    }
                )
            else:
                a, b = (
                    _build_incidence_matrix(chunk[side], block_sets)
                    for side in ("slots_a", "slots_b")
                )
                overlaps += a.T @ b
        max_overlaps = (
            (np.tril(overlaps, -1) if block_a == block_b else overlaps)
            .max(axis=1)
            .astype(np.int64)
        )
        slots = np.flatnonzero(max_overlaps)
        nulls = pa.nulls(len(slots), pa.int64())
        set_indices = block_a * block_sets + slots
        yield pa.record_batch(
            {"set_id": nulls, "place": set_indices, "shared": max_overlaps[slots]}
        )


def _index_cores(cores: DataFrame) -> SizedCheckpoint:
    """Assign each distinct core a 0-based index (`place`), ordered by set ID."""
    numbered = with_row_number(
        cores.filter("set_id = first_copy").select("set_id"), [], ["set_id"]
    )
    return measure(numbered.selectExpr("set_id", "position - 1 AS place"))


def _compute_tiled_overlaps(
    members: DataFrame,
    core_index: SizedCheckpoint,
    candidates: DataFrame,
    block_sets: int,
) -> DataFrame:
    """Return each indexed set's maximum overlap with an earlier set, and each candidate's total.

    Sets are assigned to blocks by index. A tile is a pair of blocks and receives each element
    present in both. A tile's pairwise overlaps exist only as an in-memory matrix in its task.
    """
    set_indices = core_index.lookup
    n_blocks = core_index.count // block_sets + 1
    # Cap the partition count, since even an empty partition starts a Python worker.
    n_partitions = min(get_parallelism(members.sparkSession), n_blocks**2)
    block_expr = f"place div {block_sets}"
    slot_expr = f"int(place % {block_sets})"
    grouped = members.join(set_indices, "set_id").groupBy("element", F.expr(block_expr))
    blocks_b = measure(
        grouped.agg(F.collect_list(F.expr(slot_expr))).toDF(
            "element", "block_b", "slots_b"
        )
    )
    blocks_a = blocks_b.rows.toDF("element", "block_a", "slots_a")
    elements = fan_out_join(blocks_a, blocks_b, ["element"]).filter(
        "block_a >= block_b"
    )
    set_locations = set_indices.selectExpr("set_id", block_expr, f"array({slot_expr})")
    for side in "ab":
        candidates = candidates.join(
            set_locations.toDF(side, f"block_{side}", f"slots_{side}"), side
        ).drop(side)
    tiles = union_by_name(
        elements.selectExpr("*", "0 AS is_lead"),
        candidates.selectExpr("*", "1 AS is_lead"),
    )
    return (
        tiles.drop("element")
        .repartition(n_partitions, "block_a", "block_b")
        .sortWithinPartitions("block_a", "block_b", "is_lead")
        .mapInArrow(
            partial(_compare_tiles, block_sets), "set_id long, place long, shared long"
        )
        .join(set_indices.toDF("placed", "place"), "place", "left")
        .selectExpr("coalesce(set_id, placed) AS set_id", "shared")
    )


def largest_earlier_overlap(
    members: DataFrame, rare_degree: int = RARE_DEGREE, block_sets: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return each set's `max_overlap` with any set of lower ID, omitting sets with no such overlap.

    Sets are paired on rare elements, which gives fewer than `rare_degree` pairs per row. A set's
    remaining frequent elements form its *core*. Many cores tend to be identical, so they are
    deduplicated and then compared in tiles. That work may be quadratic, but it is distributed
    across tasks and its pairs are never shuffled or stored.

    A *candidate* records that `set_id` has `shared` rare elements in common with an earlier set.
    Its total overlap also includes the intersection of cores `a` and `b`.
    """
    shared_members = measure(
        _with_degree(members).filter("degree > 1"), f"degree > {rare_degree}"
    )
    pairs = _count_shared_elements(
        shared_members.rows.filter(f"degree <= {rare_degree}")
    )
    candidates = pairs.selectExpr("a AS set_id", "a", "b", "count AS shared")
    if shared_members.count:
        frequent_members = shared_members.rows.filter(shared_members.condition).drop(
            "degree"
        )
        cores = checkpoint(find_canonical_sets(frequent_members))
        core_index, core_candidates = run_concurrently(
            members.sparkSession,
            partial(_index_cores, cores),
            partial(checkpoint, _map_candidates_to_cores(candidates, cores)),
        )
        candidates = union_by_name(
            core_candidates,
            _compute_tiled_overlaps(
                frequent_members, core_index, core_candidates, block_sets
            ),
        )
    return candidates.groupBy("set_id").agg(F.expr("max(shared) AS max_overlap"))


def _find_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidate pairs (`a`, `b`) by prefix filtering, where `b` is no larger than `a`.

    With elements ordered rarest first, sets that meet the threshold must share an element in
    their prefixes (Xiao, Wang, Lin and Yu, 2008), so there are no false negatives.
    """
    ranked = with_row_number(_with_degree(members), ["set_id"], ["degree", "element"])
    p, q = threshold.as_integer_ratio()
    # If this is the rarest element that two sets share, they share at most `rest` elements.
    overlap_bounds = ranked.filter("degree > 1").selectExpr(
        "element", "struct(size, set_id, size - position + 1 AS rest) AS a"
    )
    prefixes_a = checkpoint(overlap_bounds.filter(f"a.rest * {q} >= a.size * {p}"))
    prefixes_b = prefixes_a.toDF("element", "b").filter(
        f"b.rest * {p + q} >= b.size * {2 * p}"
    )
    return (
        fan_out_join(prefixes_a, measure(prefixes_b), ["element"])
        .filter(f"b < a AND least(a.rest, b.rest) * {p + q} >= (a.size + b.size) * {p}")
        .selectExpr(
            "a.set_id AS a", "b.set_id AS b", "a.size AS size_a", "b.size AS size_b"
        )
        .distinct()
    )


def find_similar_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs `set_a` < `set_b` with a Jaccard similarity of at least `threshold`.

    The result includes `n_shared`, `only_a` and `only_b`. Identical sets are deduplicated before
    comparison and expanded again in the result.
    """
    canonical_map = checkpoint(find_canonical_sets(members))
    deduplicated = checkpoint(deduplicate_sets(members, canonical_map))
    union_size = "size_a + size_b - n_shared"
    verified = (
        _find_candidate_pairs(deduplicated, threshold)
        .join(deduplicated.selectExpr("set_id AS b", "element"), "b")
        .join(deduplicated.selectExpr("set_id AS a", "element"), ["a", "element"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.expr("count(1) AS n_shared"))
        .filter(
            f"n_shared * {threshold.denominator} >= ({union_size}) * {threshold.numerator}"
        )
    )
    self_pairs = canonical_map.filter("set_id = first_copy").toDF("a", "n_shared", "b")
    pairs = union_by_name(verified.select("a", "b", "n_shared"), self_pairs)
    for side, name in [("a", "one"), ("b", "other")]:
        original_sets = canonical_map.selectExpr(
            f"first_copy AS {side}", f"struct(set_id, size) AS {name}"
        )
        pairs = fan_out_join(pairs, measure(original_sets), [side])
    return (
        pairs.filter("a <> b OR one < other")
        .selectExpr(
            "least(one, other) AS low", "greatest(one, other) AS high", "n_shared"
        )
        .selectExpr(
            "low.set_id AS set_a",
            "high.set_id AS set_b",
            "n_shared",
            "low.size - n_shared AS only_a",
            "high.size - n_shared AS only_b",
        )
    )
