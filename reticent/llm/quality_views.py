"""Two independent feature views for document quality scoring: text content and metadata."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reticent.llm.arrays import RaggedArray, run_start_mask, ngram_hashes
from reticent.llm.batches import iter_chunks, text_bytes
from reticent.llm.words import byte_class_ratios, split_on_whitespace

# Character classes whose ratios in a text are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
)

# Smoothing term added to the word count so that very short texts do not get extreme rates.
_PRIOR_WORDS = 10

_METADATA_HASH_BUCKETS = 2**16

Scorer = Callable[[np.ndarray], np.ndarray]


def _compute_text_features(texts: RaggedArray) -> np.ndarray:
    word_spans = split_on_whitespace(texts)
    words = word_spans.hashed()
    starts = words.window_starts(3)
    trigrams = RaggedArray(ngram_hashes(words.values, 3)[starts.values], starts.bounds)
    word_lengths = word_spans.ends - word_spans.starts
    counts = [
        words.count(word_lengths == 1),
        words.count(word_lengths > 20),
        words.count(~run_start_mask(words.rows, words.values)),
        words.lengths - words.distinct().lengths,
        trigrams.lengths - trigrams.distinct().lengths,
    ]
    rates = np.column_stack(counts) / (words.lengths[:, None] + _PRIOR_WORDS)
    return np.column_stack(
        (rates, byte_class_ratios(texts, _CHARACTER_CLASSES), words.lengths > 0)
    )


def content_features(texts: pa.Array) -> np.ndarray:
    """Compute a feature vector for each text.

    Features are the rates of unusual word lengths and of repetition, character class ratios, and
    a flag for whether the text contains any words.
    """
    return np.concatenate(
        [
            _compute_text_features(RaggedArray.from_binary(texts[chunk]))
            for chunk in iter_chunks(texts)
        ]
    )


def content_view() -> Column:
    """Return an expression that computes `content_features` for the `text` column."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return RaggedArray.from_matrix(content_features(texts)).to_lists()

    return extract_features(text_bytes())


def metadata_view(category_cols: Sequence[str], size_cols: Sequence[str]) -> Column:
    """Hash each category and log2-binned size to a feature index. Null counts as its own value."""
    values = [
        *map(F.col, category_cols),
        *(F.floor(F.log2(size_col)) for size_col in size_cols),
    ]
    hashes = (F.xxhash64(F.lit(index), value) for index, value in enumerate(values))
    return F.array(
        *(
            F.pmod(feature_hash, F.lit(_METADATA_HASH_BUCKETS))
            for feature_hash in hashes
        )
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Scorer:
    """Fit logistic regression on standardized features by Newton's method, with L2 penalty 1."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack(((features - mean) / scale, np.ones(len(features))))
    penalty = np.append(np.ones(features.shape[1]), 0.01)
    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * weights * probs * (1 - probs)) @ design + np.diag(penalty)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (labels - probs)) - penalty * coefs
        )
        coefs += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return lambda rows: (rows - mean) / scale @ coefs[:-1] + coefs[-1]


def fit_naive_bayes(
    slots: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Scorer:
    """Fit naive Bayes on the hashed feature indices in `slots`.

    Each feature is smoothed with ten pseudo-documents that follow the class prior, so unseen
    features do not affect the score.
    """
    prior = (weights @ labels + 1) / (weights.sum() + 2)
    pos_counts, neg_counts = (
        np.bincount(
            slots.ravel(),
            np.repeat(weights * class_probs, slots.shape[1]),
            _METADATA_HASH_BUCKETS,
        )
        for class_probs in (labels, 1 - labels)
    )
    log_ratios = (
        np.log(pos_counts / prior + 10) - np.log(neg_counts / (1 - prior) + 10)
    ).astype(np.float32)
    return lambda rows: log_ratios[rows].sum(axis=1, dtype=float)
