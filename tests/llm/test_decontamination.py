"""Decontamination tests using synthetic documents with exact and edited benchmark items."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from reticent.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align_with_benchmark,
    flag_contamination,
    smith_waterman,
)
from tests.llm.corpus import (
    make_documents,
    mutate_text,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

_ITEM = generate_text(1, 40)
_OTHER = generate_text(2, 16)


def _make_benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def _reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if item_word == passage_word else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == _reference_alignment_score(item, passage)
        == _reference_alignment_score(item, passage[start:end])
    )


def test_flags_edited_copies_but_not_clean_or_invalid_rows(scattered):
    words = _ITEM.split()
    leaks = [
        _ITEM,
        ",\n".join(f"“{word.upper()}”" for word in words),
        mutate_text(_ITEM, 1, 8),
        " ".join(
            [
                *words[:9],
                "so",
                "to",
                "say",
                *words[9:20],
                *words[23:31],
                "or",
                *words[31:],
            ]
        ),
        " ".join(words[20:35]),
    ]
    contaminated = [
        (n, f"{generate_text(10 + n, 70)} {leak} and so on")
        for n, leak in enumerate(leaks)
    ]
    contaminated += [
        (5, f"{generate_text(3, 200_000)} {_ITEM}"),
        (6, _ITEM),
        (6, _ITEM),
    ]
    clean = [
        (10, generate_text(4, 300)),
        (11, " ".join([generate_text(5, 30), *words[:6], generate_text(6, 30)])),
        (12, " ".join(reversed(words))),
        (13, "is it yes or no"),
        *[(14, None), (15, ""), (None, _ITEM)],
    ]
    items = [
        (9, _ITEM),
        (8, _ITEM),
        (8, _ITEM),
        (None, _OTHER),
        (1, None),
        (2, "is it yes or no"),
    ]
    docs = with_conflicting_columns(
        make_documents(scattered, [*contaminated, *clean, (20, _OTHER)])
    )
    result = flag_contamination(
        docs, with_conflicting_columns(_make_benchmark(scattered, items))
    )
    expected = [
        *((n, True, 8) for n, _ in contaminated),
        *((n, False, None) for n, _ in clean),
    ]
    expected.append((20, True, None))
    assert collect_sorted(result, "doc_id", "contaminated", "item_id") == sort_rows(
        expected
    )
    assert (
        collect_sorted(result.filter("doc_id < 2"), "similarity", "words")
        == [(1.0, "mine")] * 2
    )


def test_classifies_common_phrases_templates_and_frequent_leaks_by_score(spark):
    template = generate_text(7, 14)
    phrase = " ".join(_ITEM.split()[:4])
    items = [
        (0, _ITEM),
        *((n, f"{template} {generate_text(500 + n, 20)}") for n in range(1, 30)),
    ]
    rows = [
        *((n, f"a b c {_ITEM} {generate_text(n, 5)}") for n in range(200)),
        *((n, f"{generate_text(n, 20)} {phrase} ends") for n in range(200, 240)),
        (240, f"{template} ends"),
    ]
    docs = make_documents(spark, rows)
    benchmark = _make_benchmark(spark, items)
    expected = [
        *((n, 0, 3, 43, 40 * MATCH, 1.0) for n in range(200)),
        *((n, 0, 20, 24, 4 * MATCH, 0.1) for n in range(200, 240)),
        *((240, n, 0, 14, 14 * MATCH, 14 / 34) for n in range(1, 30)),
        # Document 7 ends with the first five words of the template.
        *((7, n, 43, 48, 5 * MATCH, 5 / 34) for n in range(1, 30)),
    ]
    assert collect_sorted(align_with_benchmark(docs, benchmark)) == sort_rows(expected)
    flagged = flag_contamination(docs, benchmark).filter("contaminated")
    assert collect_sorted(flagged, "doc_id", "item_id") == [
        *((n, 0) for n in range(200)),
        (240, 1),
    ]


def test_flags_single_seed_leak_regardless_of_copy_count(spark):
    items, rows, expected = [], [], []
    for num_copies in (10, 11, 1000):
        # Replace words in a synthetic item so that only its first 4-gram still matches.
        words = generate_text(num_copies, 16).split()
        items.append((num_copies, " ".join(words)))
        words[4::4] = ["this", "that", "other"]
        for n in range(len(rows), len(rows) + num_copies):
            rows.append((n, "so " * (n % 20) + " ".join(words)))
            expected.append((n, True, num_copies, 23 / 32))
    result = flag_contamination(
        make_documents(spark, rows), _make_benchmark(spark, items)
    )
    assert (
        collect_sorted(result, "doc_id", "contaminated", "item_id", "similarity")
        == expected
    )


def test_flags_shared_passage_regardless_of_item_count(spark):
    rows = [(num_items, generate_text(num_items, 200)) for num_items in (16, 17, 100)]
    items = [
        (1000 * num_items + n, f"{passage} {generate_text(1000 * num_items + n, 10)}")
        for num_items, passage in rows
        for n in range(num_items)
    ]
    result = flag_contamination(
        make_documents(spark, rows), _make_benchmark(spark, items)
    )
    expected = [(num_items, True, 1000 * num_items, 200 / 210) for num_items, _ in rows]
    assert (
        collect_sorted(result, "doc_id", "contaminated", "item_id", "similarity")
        == expected
    )


def test_all_items_sharing_a_seed_are_candidates(scattered):
    # Replace words in a synthetic item so that only its first 4-gram still matches.
    words = _OTHER.split()
    words[4::4] = ["this", "that", "other"]
    prefix = " ".join(words[:4])
    items = [
        *((n, f"{prefix} {generate_text(500 + n, 6)}") for n in range(20)),
        (20, _OTHER),
    ]
    docs = make_documents(scattered, [(1, " ".join(words)), (2, f"{prefix} ends")])
    result = flag_contamination(docs, _make_benchmark(scattered, items))
    assert collect_sorted(result, "doc_id", "item_id", "similarity") == [
        (1, 20, 23 / 32),
        (2, None, 0.0),
    ]


def test_empty_tables(spark):
    assert (
        flag_contamination(
            make_documents(spark, []), _make_benchmark(spark, [(1, _ITEM)])
        ).collect()
        == []
    )
    result = flag_contamination(
        make_documents(spark, [(1, _ITEM)]), _make_benchmark(spark, [])
    )
    assert collect_sorted(result, "doc_id", "contaminated") == [(1, False)]
