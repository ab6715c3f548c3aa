"""Test suffix-sort and suffix-tree deduplication against brute-force window enumeration."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reticent.llm import queries
from reticent.llm.anchors import anchor_runs, shared_runs
from reticent.llm.arrays import RaggedArray, lengths_to_bounds
from reticent.llm.batches import select_id_and_text
from reticent.llm.spans import BYTES, WORDS, remove_spans
from reticent.llm.suffix_sort import (
    _split_duplicate_runs,
    remove_repeated_windows,
    find_tied_suffixes,
)
from reticent.llm.suffix_trees import iter_deep_nodes, find_repeats, remove_repeats
from reticent.llm.tables import read_corpus_table
from tests.llm.corpus import (
    make_documents,
    mutate_text,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)


def _tokenize(text: str | None, unit):
    data = (text or "").encode()
    return data if unit is BYTES else tuple(data.split())


def _expected_repeat_positions(
    rows, window: int, unit, keep_first: bool
) -> dict[int, set[int]]:
    occurrences_by_window = defaultdict(set)
    for doc_id, text in rows:
        tokens = _tokenize(text if doc_id is not None else "", unit)
        for start in range(len(tokens) - window + 1):
            occurrences_by_window[tokens[start : start + window]].add((doc_id, start))
    repeat_positions = defaultdict(set)
    for occurrences in occurrences_by_window.values():
        for doc_id, start in (
            sorted(occurrences)[keep_first:] if len(occurrences) > 1 else ()
        ):
            repeat_positions[doc_id].update(range(start, start + window))
    return repeat_positions


def _assert_removes_windows(result, rows, window: int, unit, keep_first: bool) -> None:
    repeat_positions = _expected_repeat_positions(rows, window, unit, keep_first)
    expected = []
    for doc_id, text in rows:
        removed = repeat_positions[doc_id]
        remaining_tokens = [
            token
            for pos, token in enumerate(_tokenize(text, unit))
            if pos not in removed
        ]
        expected.append(
            (
                doc_id,
                len(removed),
                sum(pos - 1 not in removed for pos in removed),
                remaining_tokens,
            )
        )
    actual = [
        (row.doc_id, row.n_removed, len(row.removed_spans), row.kept_bytes)
        for row in result.select(
            "doc_id", "n_removed", "removed_spans", "kept_bytes"
        ).collect()
    ]
    split = list if unit is BYTES else bytes.split
    assert sort_rows((*row[:3], split(row[3])) for row in actual) == sort_rows(expected)


def _repetitive_corpus() -> list[tuple]:
    """Return rows with exact and near duplicates, a shared passage, periodic text and edge cases."""
    rng = random.Random(5)
    passage = generate_text(1, 40)
    page = generate_text(2, 150)
    texts = [
        *(
            f"{generate_text(10 + n, n % 9)} {passage} {generate_text(90 + n, n % 7)}"
            for n in range(40)
        ),
        *(mutate_text(page, seed, seed % 4) for seed in range(25)),
        *(
            " ".join(rng.choices(["a", "b"], [9, 1], k=rng.randrange(90)))
            for _ in range(25)
        ),
        *(generate_text(200 + n, 60) for n in range(10)),
        page.replace(" ", "\t\n", 30),
        "ha " * 700,
        "é" * 333,
        f"{generate_text(3, 30)} and again {generate_text(3, 30)}",
        "",
        " \n ",
        None,
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    return [
        *rows,
        (None, page),
        (7, generate_text(4, 80)),
        (7, generate_text(4, 80)),
        (8, page),
        (8, page),
    ]


@given(
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
    st.data(),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, window, data
):
    concatenated = "".join(texts).encode()
    tokens = RaggedArray(
        np.frombuffer(concatenated, np.uint8),
        lengths_to_bounds(np.array([len(t) for t in texts])),
    )
    runs = anchor_runs(tokens, window, data.draw(st.integers(1, window)))
    anchors = {}
    starts = []
    for run_start, num_windows, anchor in zip(runs.starts, runs.windows, runs.anchors):
        for start in range(run_start, run_start + num_windows):
            assert (
                anchors.setdefault(concatenated[start : start + window], anchor)
                == anchor
            )
            starts.append(start)
    assert starts == tokens.window_starts(window).values.tolist()


@given(
    st.lists(st.sampled_from([b"\0" * 7, b"a", b"\xff", b"ab" * 5])), st.integers(1, 30)
)
def test_radix_sort_returns_tied_groups_in_order(parts, depth):
    text = b"".join(parts)
    starts = np.arange(max(len(text) - depth + 1, 0))
    sorted_windows = sorted((text[start : start + depth], start) for start in starts)
    groups = [
        [start for _, start in group]
        for _, group in groupby(sorted_windows, lambda pair: pair[0])
    ]
    tied = find_tied_suffixes(
        np.frombuffer(text, np.uint8), starts, np.zeros_like(starts), depth
    )
    assert [sorted(tied[n]) for n in range(len(tied))] == [
        g for g in groups if len(g) > 1
    ]


def test_iter_deep_nodes_yields_branching_nodes():
    suffixes = [b"a b c d ", b"a b c e ", b"a b f ", b"a g ", b"h i j ", b"h i j "]
    nodes = iter_deep_nodes(
        list(zip(suffixes, [(4, 0), (2, 0), (3, 0), (1, 0), (6, 0), (5, 0)])), 2
    )
    assert [(node.depth, node.children) for node in nodes] == [
        (3, [(4, 0), (2, 0)]),
        (2, [(2, 0), (3, 0)]),
        (3, [(6, 0), (5, 0)]),
    ]


@pytest.mark.parametrize(
    "window, unit, keep_first, bucket_bytes",
    [(61, BYTES, False, 2**21), (40, BYTES, False, 300), (12, WORDS, True, 900)],
    ids=["bytes", "bytes in crowded buckets", "later words in crowded buckets"],
)
def test_suffix_sort_removes_repeated_windows(
    spark, window, unit, keep_first, bucket_bytes
):
    rows = _repetitive_corpus()
    docs = with_conflicting_columns(make_documents(spark, rows))
    result = remove_repeated_windows(docs, window, unit, keep_first, bucket_bytes)
    _assert_removes_windows(result, rows, window, unit, keep_first)
    assert collect_sorted(result.select("start", "`odd.name`").distinct()) == [
        ("mine", "mine")
    ]


@pytest.mark.parametrize("min_words, group_bytes", [(20, 2**23), (7, 200), (1, 2000)])
def test_suffix_trees_keep_only_first_occurrence(spark, min_words, group_bytes):
    rows = _repetitive_corpus()
    result = remove_repeats(
        with_conflicting_columns(make_documents(spark, rows)), min_words, group_bytes
    )
    _assert_removes_windows(result, rows, min_words, WORDS, keep_first=True)
    assert collect_sorted(result.select("start", "`odd.name`").distinct()) == [
        ("mine", "mine")
    ]


@pytest.mark.parametrize("sieved_keys", [0, 1000])
def test_deduplicates_long_texts_with_and_without_bloom_filter(
    scattered, monkeypatch, sieved_keys
):
    monkeypatch.setattr("reticent.llm.sieve.MAX_SIEVED_KEYS", sieved_keys)
    long_text = generate_text(6, 40_000)
    rows = [
        (2, long_text),
        (1, mutate_text(long_text, 1, 30)),
        (3, generate_text(7, 50)),
    ]
    docs = make_documents(scattered, rows)
    _assert_removes_windows(remove_repeats(docs), rows, 20, WORDS, keep_first=True)
    _assert_removes_windows(
        remove_repeated_windows(docs, 90), rows, 90, BYTES, keep_first=False
    )


def test_long_duplicate_yields_few_repeats_with_source_offsets(spark):
    long_text = generate_text(8, 5000)
    repeats = find_repeats(
        make_documents(spark, [(1, f"one two {long_text}"), (2, f"{long_text} end")])
    ).collect()
    assert len(repeats) < 50
    assert {(r.doc_id, r.source_id, r.source_start - r.start) for r in repeats} == {
        (2, 1, 2)
    }
    assert {pos for r in repeats for pos in range(r.start, r.end)} == set(range(5000))


@pytest.mark.parametrize("remove", [remove_repeats, remove_repeated_windows])
def test_handles_empty_input_and_duplicate_ids_with_different_texts(spark, remove):
    assert remove(make_documents(spark, [])).collect() == []
    rows = [
        (1, generate_text(1, 300)),
        (2, f"{generate_text(2, 50)} {generate_text(1, 300)}"),
        (2, "short"),
    ]
    actual = collect_sorted(
        remove(make_documents(spark, rows)).filter("doc_id = 2"), "kept_bytes"
    )
    assert actual == sort_rows([(b"short",), (f"{generate_text(2, 50)} ".encode(),)])


def test_suffix_array_dedup_query_on_sample_data(spark, small_dir):
    rows = collect_sorted(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    repeat_positions = _expected_repeat_positions(rows, 400, BYTES, keep_first=False)
    expected = []
    assert repeat_positions
    for doc_id, text in rows:
        data, removed = text.encode(), repeat_positions[doc_id]
        digest = hashlib.sha256(
            bytes(b for pos, b in enumerate(data) if pos not in removed)
        )
        num_spans = sum(pos - 1 not in removed for pos in removed)
        expected.append(
            (doc_id, len(data), len(removed), num_spans, digest.hexdigest())
        )
    assert collect_sorted(queries.suffix_array_dedup(spark, small_dir)) == expected


def test_long_runs_are_hashed_once(spark):
    texts = select_id_and_text(
        make_documents(spark, [(1, generate_text(1, 200)), (2, generate_text(1, 200))])
    )
    runs = shared_runs(texts, WORDS, 50, 12)
    assert "MapInArrow" not in runs._jdf.queryExecution().sparkPlan().toString()
    assert sum(run.end - run.start for run in runs.collect()) == 2 * 151


@pytest.mark.parametrize(
    "unit, kept",
    [(BYTES, [b" b c", b"d", b"f g", b""]), (WORDS, [b"b c", b"d ", b"f g", b""])],
)
def test_spans_are_clipped_to_document_bounds_within_a_batch(spark, unit, kept):
    docs = make_documents(spark, enumerate(["a b c", "d e", "f g", None]), partitions=1)
    rows = [(0, 0, 1), (1, 1, 9), (1, 20, 30), (3, 0, 2)]
    spans = spark.createDataFrame(rows, "doc_id long, start int, end int")
    assert collect_sorted(
        remove_spans(docs, spans, unit), "doc_id", "kept_bytes"
    ) == list(enumerate(kept))


def test_periodic_text_needs_leaves_for_only_one_period(spark):
    words = ["start", *["tick", "tock", "tack"] * 2000]
    repeats = find_repeats(make_documents(spark, [(1, " ".join(words))])).collect()
    assert len(repeats) < 20
    assert {pos for r in repeats for pos in range(r.start, r.end)} == set(
        range(4, len(words))
    )
    for r in repeats:
        assert r.source_start < r.start
        assert words[r.start : r.end] == words[r.source_start :][: r.end - r.start]


@pytest.mark.parametrize("keep_first, copies", [(True, [0, 3]), (False, [0, 1, 2, 3])])
def test_split_duplicate_runs_separates_sort_candidates_from_exact_copies(
    keep_first, copies
):
    runs = pa.record_batch(
        {
            "bucket": [1, 1, 2, 2, 2, 3, 4, 4],
            "is_periodic": [False] * 5 + [True, False, False],
            "doc_id": [9, 8, 1, 1, 2, 3, 4, 4],
            "start": [0, 5, 0, 7, 0, 0, 2, 2],
            "tokens": [b"abc", b"abc", b"def", b"def", b"deg", b"hhh", b"ijk", b"ijk"],
        }
    )
    assert [
        indices.tolist() for indices in _split_duplicate_runs(runs, keep_first)
    ] == [[2, 4, 5], copies]
