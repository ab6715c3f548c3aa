"""Vectorized byte-level BPE tokenizer that calls the model once per distinct word."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reticent.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    keep_low_bytes,
    concat_ranges,
    translate,
)

LETTER, DIGIT, SPACE, OTHER = range(4)

# English contraction suffixes that the byte-level pre-tokenizer keeps with their apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Limits the word cache to about 70 MB per task.
_MAX_CACHED_WORDS = 400_000


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _byte_alphabet() -> dict[int, int]:
    """Map space and non-printable bytes to their vocabulary code points, starting at U+0100."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {byte: 0x100 + index for index, byte in enumerate(non_printable)}


class WordCache:
    """Bounded cache of per-word results, reused across batches."""

    def __init__(self, dtype) -> None:
        self._dtype = dtype
        self._known: dict[bytes, bytes] = {}

    def apply(
        self, compute: Callable[[bytes], bytes], words: RaggedArray
    ) -> RaggedArray:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known = {}
        cache = self._known
        encoded = words.to_binary().dictionary_encode()
        results = [
            cache.get(word) or cache.setdefault(word, compute(word))
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        expanded = pa.array(results, pa.large_binary()).take(encoded.indices)
        return RaggedArray.from_binary(expanded, self._dtype)


class ByteBpe:
    """Byte-level BPE tokenizer that loads a `tokenizers` file and matches that library's ids.

    Byte-level BPE splits text into words with a fixed pattern and encodes each independently.
    Most words in a corpus repeat, so splitting is vectorized and the model runs once per distinct
    word. Special token strings are encoded as special tokens, matching the library's default.
    """

    def __init__(self, path: str) -> None:
        content = Path(path).read_text(encoding="utf-8")
        self._require_byte_level(json.loads(content), path)
        self._library = Tokenizer.from_str(content)
        self._alphabet = _byte_alphabet()
        added_tokens = self._library.get_added_tokens_decoder()
        self._special_ids = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        self._ascii_kinds = bytes(self._kind(chr(byte)) for byte in range(128)).ljust(
            256
        )
        self.id_type = np.dtype(
            "<u2" if self._library.get_vocab_size() <= 2**16 else "<u4"
        )
        self._memory = WordCache(self.id_type)

    @staticmethod
    def _require_byte_level(config: dict, path: str) -> None:
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix")),
            *(
                t[o]
                for t in config["added_tokens"]
                for o in ("lstrip", "rstrip", "single_word")
            ),
        ]
        if (pre_tokenizer.get("type"), model.get("type")) != (
            "ByteLevel",
            "BPE",
        ) or any(unsupported_options):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    def spell(self, word: bytes) -> str:
        """Map `word` to the vocabulary's byte-level alphabet, one character per byte."""
        return word.decode("latin-1").translate(self._alphabet)

    def vocabulary(self) -> frozenset[str]:
        return frozenset(self._library.get_vocab(with_added_tokens=False))

    def merge(self, symbols: str) -> list[str]:
        """Return the BPE tokens of a word already mapped to the byte-level alphabet."""
        return [token.value for token in self._library.model.tokenize(symbols)]

    def _packed_ids(self, word: bytes) -> bytes:
        if word in self._special_ids:
            ids = [self._special_ids[word]]
        else:
            ids = [token.id for token in self._library.model.tokenize(self.spell(word))]
        return np.array(ids, self.id_type).tobytes()

    def _kind(self, char: str) -> int:
        """Classify `char` via the library so Unicode version differences cannot affect splits."""
        split = self._library.pre_tokenizer.pre_tokenize_str
        samples = {LETTER: "a", DIGIT: "1", SPACE: "\t"}
        return next((k for k, s in samples.items() if len(split(s + char)) == 1), OTHER)

    def kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte of `data`, which must be valid UTF-8."""
        char_classes = translate(data, self._ascii_kinds).copy()
        lead_offsets = np.flatnonzero(data >= 0xC0)
        sizes = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        codes, inverse = np.unique(
            keep_low_bytes(sliding_uint64(data)[lead_offsets], sizes),
            return_inverse=True,
        )
        code_classes = np.array(
            [self._kind(code.decode()) for code in codes.view("S8")], np.uint8
        )
        char_classes[concat_ranges(lead_offsets, sizes)] = np.repeat(
            code_classes[inverse], sizes
        )
        return char_classes

    def special_spans(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the special tokens in `texts.values`."""
        data, spans = texts.values.tobytes(), []
        if present := sorted(
            filter(data.__contains__, self._special_ids), key=len, reverse=True
        ):
            pattern = re.compile(b"|".join(map(re.escape, present)))
            for start, end in zip(texts.bounds, texts.bounds[1:]):
                spans += [match.span() for match in pattern.finditer(data, start, end)]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        return starts, ends

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text, without inserting special tokens."""
        starts, ends = self.special_spans(texts)
        segments = RaggedArray(
            texts.values, np.unique(np.concatenate((texts.bounds, starts, ends)))
        )
        is_boundary = word_boundary_mask(segments, self.kinds(texts.values))
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        words = RaggedArray(texts.values, np.flatnonzero(is_boundary))
        ids = self._memory.apply(self._packed_ids, words)
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(words.bounds, texts.bounds)]
        )


def word_boundary_mask(texts: RaggedArray, char_classes: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries over all byte offsets, including the end offset."""
    data = texts.values
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.bounds] = True
    mask = is_text_boundary.copy()
    mask[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, it joins the next word.
    word_starts = (
        np.flatnonzero(mask[1:] & ~is_text_boundary[1:] & (char_classes == SPACE)) + 1
    )
    last_char_starts = word_starts - 1
    mask[word_starts] = data[last_char_starts] != ord(" ")
    while (is_continuation := data[last_char_starts] & 0xC0 == 0x80).any():
        last_char_starts -= is_continuation
    mask[last_char_starts] = True

    apostrophes = np.flatnonzero((data == ord("'")) & mask[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        mask[matches + 1] = False
        mask[matches + 1 + len(suffix)] = True
    return mask
