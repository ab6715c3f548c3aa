"""Test token counts against the `tokenizers` library, and packing against naive first-fit."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reticent.llm import queries
from reticent.llm.arrays import RaggedArray
from reticent.llm.packing import first_fit, pack_documents, build_training_sequences
from reticent.llm.tables import read_corpus_table
from reticent.llm.token_counts import (
    chars_within_budget,
    prefix_token_counts,
    tokens_in_prefix,
)
from reticent.llm.tokenizer import ByteBpe, resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

# Synthetic fragments that exercise every rule of the split pattern, including special tokens.
_FRAGMENTS = [
    *"a the ing s re ll ' 're 'll 1 42 . ! ==== é 中 😀 <|endoftext|> <| |>".split(),
    *[" ", "  ", "\n", "\r\n", "\t", "\0", "\x1c", "\x85", "\xa0", " "],
]


def _generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


@pytest.fixture(scope="module")
def encode():
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def batched():
    return ByteBpe(resolve_tokenizer_path())


@given(
    st.lists(st.lists(st.sampled_from(_FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_batch_encoding_matches_reference_tokenizer(encode, batched, texts):
    token_ids = batched.encode(RaggedArray.from_binary(pa.array(texts, pa.string())))
    assert [token_ids[row].tolist() for row in range(len(texts))] == [
        encode(text) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_prefix_counts_and_budgets_match_reencoding(spark, encode):
    texts = [*_generate_edge_case_texts(1500), generate_text(1, 80)]
    rows = prefix_token_counts(
        make_documents(spark, enumerate(texts)), resolve_tokenizer_path()
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        counts = [len(encode(text[:end])) for end in range(len(text) + 1)]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), counts[-1])
        assert row.tokens_by_chars == counts[1:]
        assert row.chars_by_tokens == [
            max(end for end, count in enumerate(counts) if count <= budget)
            for budget in range(1, counts[-1] + 1)
        ]


def test_longer_prefix_can_have_fewer_tokens(spark, encode):
    assert len(encode(" informatio")) > len(encode(" information")) == 1
    counts = prefix_token_counts(
        make_documents(spark, [(1, " information age")]), resolve_tokenizer_path()
    )
    assert counts.select(*map(chars_within_budget, (-1, 0, 1, 2, 99))).first() == (
        0,
        0,
        12,
        16,
        16,
    )
    assert counts.select(*map(tokens_in_prefix, (0, 12, 99))).first() == (0, 1, 2)


def test_token_counts_handle_edge_cases(spark, encode):
    long_text = generate_text(2, 60_000) + "z" * 30_000
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    counts = prefix_token_counts(
        with_conflicting_columns(make_documents(spark, rows)), resolve_tokenizer_path()
    )
    assert collect_sorted(counts, "doc_id", "n_tokens") == [
        (i, len(encode(text))) for i, text in rows
    ]
    assert (
        prefix_token_counts(
            make_documents(spark, []), resolve_tokenizer_path()
        ).collect()
        == []
    )


def test_token_count_query(spark, small_dir, encode):
    docs = collect_sorted(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    result = queries.token_counts(spark, small_dir).drop("chars_within_limit")
    assert collect_sorted(result) == [
        (i, len(t.encode()), n := len(encode(t)), n > 1024) for i, t in docs
    ]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_tournament_tree_matches_naive_first_fit(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def _tokens_per_sequence(chunks, capacity: int) -> dict[int, int]:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_packing_is_lossless_and_independent_of_partitioning(spark, encode):
    texts = [
        *_generate_edge_case_texts(200),
        *(generate_text(seed, seed % 70) for seed in range(400)),
    ]
    docs = make_documents(spark, enumerate(texts))
    packed = pack_documents(
        docs, resolve_tokenizer_path(), capacity=128, group_bytes=40_000
    )
    chunks = packed.collect()
    reconstructed = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(reconstructed[chunk.doc_id])
        reconstructed[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert reconstructed == {
        doc_id: [*encode(text), 1] for doc_id, text in enumerate(texts)
    }
    sequence_lengths = _tokens_per_sequence(chunks, 128)
    assert sum(sequence_lengths.values()) > 0.98 * 128 * len(sequence_lengths)
    assert len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 2
    repacked = pack_documents(
        docs.repartition(2), resolve_tokenizer_path(), capacity=128, group_bytes=40_000
    )
    assert sorted(repacked.collect()) == sorted(chunks)


def test_packing_handles_edge_cases(spark, encode):
    long_text = generate_text(3, 50_000)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    chunks = pack_documents(
        with_conflicting_columns(make_documents(spark, rows)), resolve_tokenizer_path()
    )
    expected_counts = [(doc_id, len(encode(text)) + 1) for doc_id, text in rows]
    assert (
        collect_sorted(chunks.filter("start = 0"), "doc_id", "doc_tokens")
        == expected_counts
    )
    assert sum(_tokens_per_sequence(chunks.collect(), 2048).values()) == sum(
        n for _, n in expected_counts
    )
    assert (
        pack_documents(make_documents(spark, []), resolve_tokenizer_path()).collect()
        == []
    )


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, encode):
    docs = make_documents(spark, [(1, "a b c d"), (2, "e f g"), (3, "h")])
    chunks = pack_documents(docs, resolve_tokenizer_path(), capacity=8)
    rows = (
        build_training_sequences(chunks, capacity=8, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (row.piece_offsets, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == [
        ([0, 5], [*encode("a b c d"), 1, *encode("h"), 1, 7]),
        ([0], [*encode("e f g"), 1]),
    ]


def test_packing_query(spark, small_dir, encode):
    docs = collect_sorted(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    token_ids = {doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in docs}
    chunks = queries.packed_pieces(spark, small_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert sum(_tokens_per_sequence(chunks, 2048).values()) == sum(
        map(len, token_ids.values())
    )
