"""Test the Chosen Path similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import pytest

from reticent.llm.chosen_path import ChosenPathJoin
from tests.llm.corpus import (
    make_documents,
    mutate_text,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)


def _shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def _brute_force_clusters(rows, threshold_pct: int) -> list[tuple]:
    shingle_sets = {
        doc_id: _shingles(text) for doc_id, text in rows if doc_id is not None
    }
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left_set) + len(right_set) - overlap
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (n, len(_shingles(text)), min(clusters[n]), n == min(clusters[n]))
        for n, text in rows
    )


def test_clusters_edge_cases_transitive_chains_and_borderline_pairs(spark):
    words = [f"w{n}" for n in range(104)]
    long_text = generate_text(1, 60_000)
    chain = [generate_text(2, 200)]
    for seed in range(30):
        chain.append(mutate_text(chain[-1], seed, 2))
    texts = [
        *reversed(chain),
        *(mutate_text(generate_text(10 + n // 4, 130), n, n % 4) for n in range(120)),
        *(" ".join(words[:104]), " ".join(words[:89]), " ".join(words[16:])),
        *(
            long_text,
            mutate_text(long_text, 1, 200),
            "Two  WORDS",
            "two\nwords",
            "two words É",
            "two words é",
        ),
        *("ha " * 5, "ha " * 900, "", "", " \t", None, None),
    ]
    rows = [
        *enumerate(texts, -20),
        (None, chain[0]),
        (900, generate_text(3, 50)),
        (900, generate_text(3, 50)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert collect_sorted(ChosenPathJoin(0.85).classes(docs)) == _brute_force_clusters(
        rows, 85
    )


def test_splitting_oversized_nodes_preserves_clusters(scattered):
    """Cover a dense cluster, a sparse one and texts sharing only a header, with 8 docs per node."""
    texts = [
        *(mutate_text(generate_text(1, 300), seed, seed % 3) for seed in range(90)),
        *(mutate_text(generate_text(2, 75), seed, 1) for seed in range(40)),
        *(
            f"{generate_text(3, 60)} {generate_text(100 + seed, 25)}"
            for seed in range(70)
        ),
    ]
    rows = list(enumerate(texts))
    result = ChosenPathJoin(0.8, node_docs=8).classes(make_documents(scattered, rows))
    assert collect_sorted(result) == _brute_force_clusters(rows, 80)


def test_recall_at_threshold_meets_target(spark):
    word_lists = [[f"p{pair}w{n}" for n in range(54)] for pair in range(600)]
    rows = enumerate(
        " ".join(words[:size]) for words in word_lists for size in (54, 44)
    )
    join = ChosenPathJoin(0.8, recall=0.6)
    assert 1 < join.trees < ChosenPathJoin(0.8).trees
    assert (
        0.6 * 600
        <= join.classes(make_documents(spark, rows)).filter("NOT kept").count()
        < 600
    )


def test_drop_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (1, text),
        (1, text),
        (2, mutate_text(text, 1, 1)),
        (3, None),
        (None, text),
        (4, "other"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated = ChosenPathJoin().drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "kept") == [
        (None, "mine"),
        (1, "mine"),
        (3, "mine"),
        (4, "mine"),
    ]


def test_accepts_empty_input_and_rejects_invalid_recall(spark):
    assert ChosenPathJoin().classes(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        ChosenPathJoin(recall=1)
