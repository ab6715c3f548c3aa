"""Test the pivot index against a brute-force k-nearest-neighbor search."""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from reticent.llm.pivot_search import build_index
from tests.llm.corpus import collect_sorted, with_conflicting_columns


def _make_vectors(spark, rows, element_type: str = "long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def _brute_force_knn(rows, queries, k: int, skip_own: bool = True) -> list[tuple]:
    neighbors = []
    for query_id, query in sorted(queries):
        candidates = (row for row in rows if row[0] != query_id or not skip_own)
        scores = sorted((-sum(map(mul, query, vector)), n) for n, vector in candidates)
        neighbors += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:k], 1)
        ]
    return neighbors


def _generate_clustered_points(count: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 6))
    centroids *= 500 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(12, size=count)] + rng.normal(size=(count, 6))
    return list(enumerate(points.astype(int).tolist()))


def test_search_is_exact_with_ties_varying_norms_and_skew(scattered):
    rng = np.random.default_rng(2)
    scaled = rng.integers(-3, 4, size=(900, 5)) * rng.integers(1, 4, size=(900, 1))
    rows = list(enumerate([*scaled.tolist(), *[[5, 5, 5, 0, -5]] * 450, [0] * 5], -50))
    vectors = _make_vectors(scattered, rows)
    index = build_index(vectors, block_rows=30, sample_rows=300)
    result = index.search(vectors.filter("vec_id % 10 = 0"), k=20)
    assert collect_sorted(result) == _brute_force_knn(
        rows, [row for row in rows if row[0] % 10 == 0], 20
    )
    assert max(len(block.ids) // 8 for block in index.blocks.collect()) <= 60


def test_bounds_prune_most_annuli_for_clustered_vectors(spark):
    rows = _generate_clustered_points(2000)
    index = build_index(_make_vectors(spark, rows), block_rows=40)
    expected = _brute_force_knn(rows, rows[:30], 5)
    assert (
        collect_sorted(index.search(_make_vectors(spark, rows[:30]), k=5)) == expected
    )

    ids, embeddings = zip(*rows[:30])
    query_batch = pa.record_batch({"query_id": ids, "embedding": embeddings})
    (located,) = index.directory.locate([query_batch])
    kth_scores = pa.array([score for _, rank, _, score in expected if rank == 5])
    probes = index.directory.visit(
        slice(None), [located.append_column("floor", kth_scores)]
    )
    num_probes = sum(len(probe["query_ids"][0].as_py()) // 8 for probe in probes)
    assert num_probes < 0.2 * 30 * len(index.directory.annuli)


def test_search_handles_edge_cases_and_fewer_than_k_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.25, 8.0]),
        (5, [1.0, 2.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [9.0]),
    ]
    vectors = with_conflicting_columns(
        _make_vectors(spark, [*valid_rows, valid_rows[0], *invalid_rows], "double")
    )
    index = build_index(vectors)
    assert collect_sorted(index.search(vectors, k=20)) == _brute_force_knn(
        valid_rows, valid_rows, 20
    )
    with_self_matches = index.search(vectors, k=2, skip_own=False)
    assert collect_sorted(with_self_matches) == _brute_force_knn(
        valid_rows, valid_rows, 2, skip_own=False
    )
    with pytest.raises(ValueError):
        index.search(_make_vectors(spark, [(1, [1])]), k=1)


def test_search_is_exact_for_large_integers(spark):
    rows = [(n, [2**30 + n % 3, 2**30 - n]) for n in range(40)]
    vectors = _make_vectors(spark, rows)
    assert collect_sorted(
        build_index(vectors).search(vectors, k=3)
    ) == _brute_force_knn(rows, rows, 3)


def test_empty_index_or_queries_return_no_rows(spark):
    vectors = _make_vectors(spark, _generate_clustered_points(5))
    empty_df = _make_vectors(spark, [])
    assert build_index(empty_df).search(vectors, k=3).collect() == []
    assert build_index(vectors).search(empty_df, k=3).collect() == []
