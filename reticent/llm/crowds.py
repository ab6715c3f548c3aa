"""Exact candidate generation for near-duplicate groups too large to compare in one task.

Each group has already been partitioned into blocks and compared within each block, which connects
most of its members. The remaining step is to check whether members outside the largest connected
component have matches in other blocks.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.llm.arrays import RaggedArray
from reticent.llm.batches import map_chunks
from reticent.llm.shingles import shingle_sets
from reticent.llm.sieve import bloom_filtered_join
from reticent.operators.execution import checkpoint, checkpoint_lookup_table


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Count each member's shingles (`size`) and those also in other components (`shared`)."""

    def extract_shingles(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], shingle_words)
        shingles = RaggedArray(sets.values.view(np.int64), sets.bounds).to_lists()
        return {
            "doc_id": batch["doc_id"],
            "component": batch["component"],
            "shingles": shingles,
        }

    docs = bloom_filtered_join(texts, members.select("doc_id", "component").distinct())
    sets = map_chunks(
        docs, extract_shingles, "doc_id long, component long, shingles array<long>"
    )
    exploded = sets.selectExpr("*", "size(shingles) AS size").withColumn(
        "id", F.explode("shingles")
    )
    shared_flags = exploded.groupBy("id").agg(
        F.expr("min(component) != max(component) AS crosses")
    )
    return (
        exploded.join(
            checkpoint_lookup_table(shared_flags.filter("crosses")), "id", "left"
        )
        .groupBy("doc_id")
        .agg(
            F.min("size").cast("long").alias("size"), F.count("crosses").alias("shared")
        )
    )


def build_candidate_tiles(
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    capacity: int,
) -> DataFrame:
    """Return tile assignments (`doc_id`, `block`) covering all pairs that could merge components.

    Each row of `members` has a `group`, its `block`, the group's number of `blocks`, a `weight`
    and a `component`. A member outside the largest component is pruned if it would miss the
    threshold even with all its shared shingles in the group's smallest set. The remaining
    candidates are hash-partitioned into strips of about `capacity` total weight, and each strip is
    paired with every block of its group.
    """
    members = checkpoint(members)
    counts = checkpoint_lookup_table(
        _count_shared_shingles(members, texts, shingle_words)
    )
    member_stats = members.join(counts, "doc_id")
    component_stats = member_stats.groupBy("group", "component").agg(
        F.sum("weight").alias("load"), F.min("size").alias("size")
    )
    group_stats = component_stats.groupBy("group").agg(
        F.expr("max(struct(load, component)).component AS largest"),
        F.min("size").alias("smallest"),
    )
    min_union_size = "size + greatest(smallest - shared, 0)"
    candidates = checkpoint(
        member_stats.join(checkpoint_lookup_table(group_stats), "group")
        .filter("component != largest")
        .filter(
            f"{threshold.denominator} * shared >= {threshold.numerator} * ({min_union_size})"
        )
    )
    strips = candidates.groupBy("group").agg(
        F.ceil(F.sum("weight") / capacity).alias("strips")
    )
    strips = checkpoint_lookup_table(strips)
    strip_rows = candidates.join(strips, "group").selectExpr(
        "doc_id",
        "group",
        "pmod(xxhash64(doc_id), strips) AS strip",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    block_rows = members.join(strips, "group").selectExpr(
        "doc_id", "group", "explode(sequence(0, strips - 1)) AS strip", "block"
    )
    return strip_rows.union(block_rows).selectExpr(
        "doc_id", "xxhash64(group, strip, block) AS block"
    )
