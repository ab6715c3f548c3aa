"""Compute exact token counts for every prefix of a text using dynamic programming.

Truncating a text can change how its last word is merged, so prefix counts cannot be derived from
the token offsets of the full text. However, a token sequence is a valid BPE encoding if and only
if every adjacent pair is the BPE encoding of its own bytes (Berglund and van der Merwe 2023).
The last token of a prefix is therefore the unique token ending there that is compatible with the
last token of the preceding prefix, and the count is that prefix's count plus one.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reticent.llm.arrays import RaggedArray, lengths_to_bounds
from reticent.llm.batches import select_id_and_text, map_chunks
from reticent.llm.tokenizer import LETTER, SPACE, ByteBpe, WordCache, word_boundary_mask
from reticent.llm.words import find_runs

_MAX_CACHED_PAIRS = 300_000

_SCHEMA = (
    "doc_id long, n_bytes long, n_tokens long, tokens_by_chars array<int>, "
    "chars_by_tokens array<int>"
)


class _PrefixCounter:
    def __init__(self, tokenizer: ByteBpe) -> None:
        self._tokenizer = tokenizer
        self._vocabulary = tokenizer.vocabulary()
        self._last_of_two: dict[str, int] = {}
        self._memory = WordCache(np.int8)

    def _judge(self, pair: str) -> int:
        """Cache and return the length of the last token of `pair`, or -1 if it has over two."""
        if len(self._last_of_two) > _MAX_CACHED_PAIRS:
            self._last_of_two.clear()
        tokens = self._tokenizer.merge(pair)
        return self._last_of_two.setdefault(
            pair, len(tokens[-1]) if len(tokens) <= 2 else -1
        )

    def _steps(self, word: bytes) -> bytes:
        """Return the token count delta for each byte of `word`."""
        symbols = self._tokenizer.spell(word)
        get_cached = self._last_of_two.get
        last_token_starts = [0]
        counts = [0]
        deltas = array("b")
        for end in range(1, len(symbols) + 1):
            for start in range(end - 1, -1, -1):
                if symbols[start:end] in self._vocabulary:
                    pair = symbols[last_token_starts[start] : end]
                    if (get_cached(pair) or self._judge(pair)) == end - start:
                        break
            last_token_starts.append(start)
            deltas.append(counts[start] + 1 - counts[-1])
            counts.append(counts[start] + 1)
        return deltas.tobytes()

    def _plain_totals(self, texts: RaggedArray) -> np.ndarray:
        """Return the batch's cumulative token count if truncated at each byte offset."""
        data = texts.values
        char_classes = self._tokenizer.kinds(texts.values)
        words = RaggedArray(
            data, np.flatnonzero(word_boundary_mask(texts, char_classes))
        )
        totals = lengths_to_bounds(self._memory.apply(self._steps, words).values)

        # A three-byte contraction such as 're splits into two words if truncated after two bytes.
        offsets = words.bounds[:-1][words.lengths == 3]
        offsets = offsets[
            (data[offsets] == ord("'")) & (char_classes[offsets + 1] == LETTER)
        ]
        totals[offsets + 2] = totals[offsets] + 2

        # Trailing whitespace stays a single word, since no following word takes its last character.
        whitespace_runs = find_runs(texts, char_classes == SPACE)
        is_multibyte = whitespace_runs.ends - whitespace_runs.starts > 1
        starts = whitespace_runs.starts[is_multibyte]
        ends = whitespace_runs.ends[is_multibyte]
        deltas = self._memory.apply(self._steps, texts.cut(starts, ends - starts))
        totals[ends] = totals[starts] + np.diff(
            lengths_to_bounds(deltas.values)[deltas.bounds]
        )
        return totals

    def _totals(self, texts: RaggedArray) -> np.ndarray:
        """Like `_plain_totals`, but with special tokens. Incomplete ones count as plain text."""
        starts, ends = self._tokenizer.special_spans(texts)
        totals = self._plain_totals(
            RaggedArray(texts.values, np.union1d(texts.bounds, ends))
        )
        overcounts = lengths_to_bounds(totals[ends] - totals[starts] - 1)
        return totals - np.repeat(
            overcounts, np.diff(ends, prepend=0, append=len(totals))
        )

    def __call__(self, batch: pa.RecordBatch) -> dict:
        texts = RaggedArray.from_binary(batch["text"])
        totals = self._totals(texts)
        is_lead_byte = texts.values & 0xC0 != 0x80
        counts = totals[np.append(is_lead_byte, True)][1:]
        char_bounds = lengths_to_bounds(texts.count(is_lead_byte))
        token_bounds = totals[texts.bounds]
        suffix_min = np.minimum.accumulate(counts[::-1])
        max_prefix_chars = np.cumsum(np.bincount(suffix_min)[1:])
        counts -= np.repeat(token_bounds[:-1], np.diff(char_bounds))
        max_prefix_chars -= np.repeat(char_bounds[:-1], np.diff(token_bounds))
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": texts.lengths,
            "n_tokens": np.diff(token_bounds),
            "tokens_by_chars": RaggedArray(
                counts.astype(np.int32), char_bounds
            ).to_lists(),
            "chars_by_tokens": RaggedArray(
                max_prefix_chars.astype(np.int32), token_bounds
            ).to_lists(),
        }


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and two prefix lookup arrays for each row of `docs`.

    Element `i` (1-based) of `tokens_by_chars` is the token count of the first `i` characters
    tokenized on their own. Element `b` of `chars_by_tokens` is the length of the longest prefix
    with at most `b` tokens. Query them with `tokens_in_prefix` and `chars_within_budget`, which
    also work on a stored result. No shuffle is required.

    Texts are not truncated, and null text is treated as empty. Rows with a null or duplicate
    `doc_id` are processed normally. Other columns are ignored. Empty input gives empty output.
    """
    return map_chunks(
        select_id_and_text(docs), _PrefixCounter(ByteBpe(tokenizer_path)), _SCHEMA
    )


def _element_at_clamped(array_col: str, index: Column | int) -> Column:
    return F.coalesce(
        F.get(array_col, F.least(F.lit(index), F.size(array_col)).cast("int") - 1),
        F.lit(0),
    )


def tokens_in_prefix(chars: Column | int) -> Column:
    """Return the token count of the text truncated to `chars` characters."""
    return _element_at_clamped("tokens_by_chars", chars)


def chars_within_budget(budget: Column | int) -> Column:
    """Return the character length of the longest prefix that fits in `budget` tokens."""
    return _element_at_clamped("chars_by_tokens", budget)
