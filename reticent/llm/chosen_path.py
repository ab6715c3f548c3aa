"""Near-duplicate detection with a chosen-path similarity join (Christiani, Pagh, Sivertsen 2018).

Each document gets a MinHash signature. A tree node samples a few signature positions and
assigns each of its documents to one child per sampled value. With `1 / threshold` positions
on average, a similar pair is expected to share one child, while dissimilar pairs quickly
separate. Small nodes are compared exhaustively on the full shingle sets, so there are no
false positives, and enough independent trees are built to reach the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.llm.arrays import RaggedArray, run_start_mask, mix_hash, concat_ranges
from reticent.llm.batches import select_id_and_text, map_chunks
from reticent.llm.crowds import build_candidate_tiles
from reticent.llm.shingles import (
    label_components,
    minhash_signatures,
    set_digests,
    shingle_sets,
    similar_pairs,
)
from reticent.llm.sieve import bloom_filtered_join
from reticent.operators.components import connected_components
from reticent.operators.execution import (
    checkpoint_as_table,
    checkpoint_lookup_table,
    measure,
)

_NUM_MINHASHES = 128

# Node sizes are counted only every few levels, since each count requires a shuffle.
_LEVELS_PER_PASS, _MAX_PASSES = 3, 4

# Approximate node capacity in shingles, which applies even to nodes with few documents.
_NODE_SHINGLES = 2**19

# Documents whose similarity reaches this fraction of the threshold are not worth splitting.
_NEARLY = 0.9


def _compute_sketches(shingle_words: int, seed: int, docs: pa.RecordBatch) -> dict:
    sets = shingle_sets(docs["text"], shingle_words)
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": sets.lengths,
        "digest": RaggedArray.from_matrix(set_digests(sets)).to_binary(),
        "tokens": RaggedArray.from_matrix(
            minhash_signatures(sets, _NUM_MINHASHES, seed)
        ).to_binary(),
    }


def _branch_to_descendants(threshold: float, seed: int, sets: pa.RecordBatch) -> dict:
    """Assign each set to descendants of its current nodes, `_LEVELS_PER_PASS` levels down."""
    signatures = RaggedArray.from_binary(sets["tokens"], np.uint16).values.reshape(
        -1, _NUM_MINHASHES
    )
    rows = sets["nodes"].value_parent_indices().to_numpy()
    parents = sets["nodes"].flatten()
    nodes = parents.field("node").to_numpy()
    parent_indices = np.arange(len(parents))
    for _ in range(_LEVELS_PER_PASS):
        fanouts = (1 / threshold + mix_hash(seed, nodes) / 2**64).astype(np.int64)
        branch_hashes = mix_hash(
            np.repeat(nodes, fanouts), concat_ranges(1, fanouts), seed
        )
        parent_indices = np.repeat(parent_indices, fanouts)
        nodes = mix_hash(
            branch_hashes,
            signatures[rows[parent_indices], branch_hashes % _NUM_MINHASHES],
        ).view(np.int64)
    return {
        "node": nodes,
        "doc_id": sets["doc_id"].take(rows[parent_indices]),
        "weight": sets["weight"].take(rows[parent_indices]),
        "parent_size": parents.field("size").take(parent_indices),
    }


def _compare_blocks(
    shingle_words: int, threshold: Fraction, blocks: pa.RecordBatch
) -> dict:
    """Compare all pairs in each block; return only the edges needed to connect each component."""
    sets = shingle_sets(blocks["text"], shingle_words)
    doc_ids = blocks["doc_id"].to_numpy()
    root_ids = doc_ids.copy()
    bounds = np.flatnonzero(np.append(run_start_mask(blocks["block"].to_numpy()), True))
    for start, end in pairwise(bounds):
        matches = similar_pairs(sets.part(start, end), threshold)
        root_ids[start:end] = doc_ids[start + label_components(matches)]
    return {
        "doc_id": doc_ids[doc_ids != root_ids],
        "reached": root_ids[doc_ids != root_ids],
    }


@dataclass(frozen=True)
class ChosenPathJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Each shingle has `shingle_words` words. `recall` is the worst-case probability of finding a
    match, for a pair exactly at the threshold in the deepest node. It is much higher for nearly
    all pairs. Nodes with up to about `node_docs` documents count as small.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    node_docs: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "need 0.5 <= threshold <= 1, 0 < recall < 1 and shingles of words"
            )

    @property
    def _exact(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def trees(self) -> int:
        """The minimum number of trees needed to reach `recall`, allowing for MinHash variance."""
        min_fanout, extra_branch_prob = divmod(1 / self.threshold, 1)
        match_counts = np.arange(_NUM_MINHASHES + 1)
        likelihood = np.array(
            [float(math.comb(_NUM_MINHASHES, n)) for n in match_counts]
        )
        likelihood *= self.threshold**match_counts * (1 - self.threshold) ** (
            _NUM_MINHASHES - match_counts
        )
        collision_prob = np.ones(_NUM_MINHASHES + 1)
        for _ in range(_LEVELS_PER_PASS * _MAX_PASSES):
            child_prob = collision_prob * match_counts / _NUM_MINHASHES
            collision_prob = 1 - (1 - child_prob) ** min_fanout * (
                1 - extra_branch_prob * child_prob
            )
        return next(
            n
            for n in count(1)
            if likelihood @ (1 - collision_prob) ** n <= 1 - self.recall
        )

    def _grow(self, sets: DataFrame) -> DataFrame:
        """Build the trees and return the `group`, `doc_id` and `weight` of all leaf members.

        A node is a leaf if it is small, if it retains so much of its parent that its members must
        be very similar, or if it is at the maximum depth. The trees produce largely the same
        leaves, so those with the same minimum `doc_id` are merged into a group with that ID.
        """
        roots = (
            F.expr(f"struct({n}L AS node, bigint(NULL) AS size)")
            for n in range(self.trees)
        )
        frontier = sets.withColumn("nodes", F.array(*roots))
        leaves = []
        max_size_ratio = (_NEARLY * self.threshold) ** _LEVELS_PER_PASS
        should_split = f"load > {_NODE_SHINGLES} AND (size >= {max_size_ratio}D * parent_size) IS NOT TRUE"
        schema = "node long, doc_id long, weight long, parent_size long"
        branch = partial(_branch_to_descendants, self.threshold, self.seed)
        for pass_number in range(1, _MAX_PASSES + 1):
            members = map_chunks(frontier, branch, schema, "tokens")
            node_stats = members.groupBy("node").agg(
                F.count("*").alias("size"),
                F.sum("weight").alias("load"),
                F.min("doc_id").alias("group"),
            )
            candidates = members.join(
                checkpoint_lookup_table(node_stats.filter("size > 1")), "node"
            )
            level = measure(
                candidates, should_split if pass_number < _MAX_PASSES else "false"
            )
            leaves.append(level.rows.filter(f"NOT ({level.condition})"))
            if not level.count:
                break
            nodes = F.collect_list(F.struct("node", "size")).alias("nodes")
            pending = level.rows.filter(should_split).groupBy("doc_id").agg(nodes)
            frontier = sets.join(checkpoint_lookup_table(pending), "doc_id")
        return (
            reduce(DataFrame.unionByName, leaves)
            .select("group", "doc_id", "weight")
            .distinct()
        )

    def _edges(self, blocks: DataFrame, texts: DataFrame) -> DataFrame:
        blocks_by_doc = blocks.groupBy("doc_id").agg(
            F.collect_set("block").alias("blocks")
        )
        block_texts = bloom_filtered_join(texts, blocks_by_doc).select(
            "doc_id", "text", F.explode("blocks").alias("block")
        )
        compare = partial(_compare_blocks, self.shingle_words, self._exact)
        return map_chunks(
            block_texts, compare, "doc_id long, reached long", key="block"
        )

    def _components(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return `doc_id` and `component_id` for each set connected to one with a smaller ID.

        A large group is hash-partitioned into blocks that each include its minimum `doc_id`. This
        connects a near-duplicate cluster in linear time; `build_candidate_tiles` covers the rest.
        """
        members = measure(self._grow(sets)).rows
        n_blocks = F.ceil(F.sum("weight") / _NODE_SHINGLES).alias("blocks")
        with_block_counts = members.join(
            checkpoint_lookup_table(members.groupBy("group").agg(n_blocks)), "group"
        )
        block_id = F.expr("pmod(xxhash64(group, doc_id), blocks)")
        partitioned = measure(
            with_block_counts.withColumn("block", block_id), "blocks > 1"
        )
        initial_blocks = partitioned.rows.selectExpr(
            "xxhash64(group, block) AS block", "explode(array(doc_id, group)) AS doc_id"
        )
        labels = connected_components(self._edges(initial_blocks, texts)).toDF(
            "doc_id", "component_id"
        )
        if partitioned.count:
            large_groups = partitioned.rows.filter(partitioned.condition).join(
                labels, "doc_id", "left"
            )
            large_groups = large_groups.withColumn(
                "component", F.coalesce("component_id", "doc_id")
            )
            tiles = build_candidate_tiles(
                large_groups, texts, self.shingle_words, self._exact, _NODE_SHINGLES
            )
            labels = connected_components(labels.union(self._edges(tiles, texts)))
        return labels.toDF("doc_id", "component_id")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

        `component_id` is the minimum ID in the cluster, and `kept` flags that document. Identical
        shingle sets are deduplicated before building the trees, and no pair list is materialized.
        Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle
        counts as one shingle. Null or blank texts have no shingles and match nothing; rows with a
        null `doc_id` also match nothing. Each input row yields one output row, even if repeated.
        Other columns are ignored, and empty input gives empty output.
        """
        texts = select_id_and_text(docs)
        schema = "doc_id long, n_shingles long, digest binary, tokens binary"
        sketch = partial(_compute_sketches, self.shingle_words, self.seed)
        sketches = checkpoint_as_table(map_chunks(texts, sketch, schema))
        is_eligible = "doc_id IS NOT NULL AND n_shingles > 0"
        min_weight = _NODE_SHINGLES // self.node_docs
        max_weight = _NODE_SHINGLES // 2
        sets = checkpoint_as_table(
            sketches.filter(is_eligible)
            .withColumn(
                "weight",
                F.expr(f"least(greatest(n_shingles, {min_weight}), {max_weight})"),
            )
            .groupBy("digest", "weight", "tokens")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        labels = self._components(sets.select("doc_id", "weight", "tokens"), texts)
        components_by_digest = (
            sets.join(checkpoint_lookup_table(labels), "doc_id", "left")
            .filter("copies > 1 OR component_id IS NOT NULL")
            .selectExpr("digest", "coalesce(component_id, doc_id) AS least")
        )
        component_sql = (
            f"coalesce(if({is_eligible}, least, NULL), doc_id) AS component_id"
        )
        return (
            sketches.join(
                checkpoint_lookup_table(components_by_digest), "digest", "left"
            )
            .selectExpr("doc_id", "n_shingles", component_sql)
            .withColumn("kept", F.expr("doc_id <=> component_id"))
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return one copy of each row of `docs` that `classes` marks `kept`, with all columns."""
        kept_counts = (
            self.classes(docs)
            .filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.count_if("kept").alias("kept"))
        )
        duplicates = measure(kept_counts.filter("kept != 1"), "kept > 1")
        deduplicated = bloom_filtered_join(
            docs, duplicates.rows.select("doc_id"), "left_anti"
        )
        if duplicates.count:
            repeated_docs = docs.join(duplicates.lookup, "doc_id", "left_semi")
            deduplicated = deduplicated.unionByName(
                repeated_docs.dropDuplicates(["doc_id", "text"])
            )
        return deduplicated
