"""A lexicon of toxic words and stems, learned from labelled documents in any language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    keep_low_bytes,
    mix_hash,
    translate,
)
from reticent.llm.batches import map_chunks
from reticent.llm.words import Words, lower_case, split_on_punctuation

FOLDS = 4

# Leetspeak characters used to evade filters, and the letters they stand for.
LOOK_ALIKES, _MEANT = "013457@$", "oieastas"

# Byte lengths of the prefixes used as terms alongside whole words, to cover inflections.
_STEM_BYTES = (4, 5, 6, 7)

# Smoothing pseudo-count: each term starts with this many documents at the base rate.
_PRIOR_DOCS = 3

# One occurrence per this many words gives a term a full vote; repeats raise it to at most two.
_NOTICED_WITHIN = 500

MIN_STRENGTH = 0.3

_FILTER_BITS = 22


def normalize_words(lowercased: RaggedArray) -> Words:
    """Replace leetspeak characters with letters and split the lowercased texts into words."""
    table = bytes.maketrans(LOOK_ALIKES.encode(), _MEANT.encode())
    return split_on_punctuation(
        RaggedArray(translate(lowercased.values, table), lowercased.bounds)
    )


def _term_hashes(words: Words) -> np.ndarray:
    """Return one row per word, containing the hashes of the word and its stems."""
    hashes = words.hashed().values
    sizes = words.ends - words.starts
    prefixes = sliding_uint64(words.texts.values)[words.starts]
    stems = (
        np.where(sizes >= size, mix_hash(keep_low_bytes(prefixes, size)), hashes)
        for size in _STEM_BYTES
    )
    return np.column_stack((hashes, *stems))


def _term_strength(toxic, total, base_rate: float):
    """Return smoothed term toxicity: 0 at the base rate, approaching 1 if always toxic."""
    return (toxic - base_rate * total) / ((total + _PRIOR_DOCS) * (1 - base_rate))


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes and `strengths`: one column per held-out fold, then one for all data.

    Training documents use their out-of-fold column to avoid target leakage. Otherwise their rare
    words would reveal the label, and the classifier would overfit to them.
    """

    terms: np.ndarray
    strengths: np.ndarray

    def word_strengths(self, words: Words, folds: np.ndarray) -> np.ndarray:
        """Return each word's maximum term strength, using the column for its document's fold."""
        terms = _term_hashes(words)
        max_strengths = np.zeros(len(words.starts))
        bit_filter = np.zeros(2**_FILTER_BITS, bool)
        bit_filter[self.terms >> 64 - _FILTER_BITS] = True
        word_idx, term_idx = np.nonzero(
            bit_filter[(terms >> 64 - _FILTER_BITS).view(np.int64)]
        )
        entry = np.minimum(
            np.searchsorted(self.terms, terms[word_idx, term_idx]), len(self.terms) - 1
        )
        in_lexicon = self.terms[entry] == terms[word_idx, term_idx]
        word_idx = word_idx[in_lexicon]
        entry = entry[in_lexicon]
        fold = folds[np.searchsorted(words.bounds, word_idx, "right") - 1]
        np.maximum.at(max_strengths, word_idx, self.strengths[entry, fold])
        return max_strengths


def _count_votes(batch: pa.RecordBatch) -> dict:
    """Sum weighted votes per term and fold, for all documents (`total`) and for `toxic` ones."""
    words = normalize_words(lower_case(batch["text"]))
    terms = _term_hashes(words)
    doc_lengths = np.diff(words.bounds)
    rows = np.repeat(np.arange(len(batch)), doc_lengths * terms.shape[1])
    doc_terms = pa.table({"term": terms.ravel().view(np.int64), "row": rows})
    doc_terms = doc_terms.group_by(["term", "row"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    rows = doc_terms["row"].to_numpy()
    counts = doc_terms["count_all"].to_numpy()
    weight = np.minimum(np.sqrt(counts), 2) * np.minimum(
        counts * _NOTICED_WITHIN / doc_lengths[rows], 1
    )
    # Round to multiples of 1/64 so that floating-point sums are exact in any order.
    votes = np.round(64 * weight) / 64
    folds = batch["fold"].take(rows)
    toxic_votes = votes * batch["label"].to_numpy()[rows]
    sums = (
        pa.table(
            {
                "term": doc_terms["term"],
                "fold": folds,
                "toxic": toxic_votes,
                "total": votes,
            }
        )
        .group_by(["term", "fold"], use_threads=False)
        .aggregate([("toxic", "sum"), ("total", "sum")])
    )
    return {
        name.removesuffix("_sum"): sums[name].to_numpy() for name in sums.column_names
    }


def learn_lexicon(train_df: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Learn the `max_terms` strongest terms from rows with `text`, `label` and `fold` columns."""
    counts = map_chunks(
        train_df, _count_votes, "term long, fold int, toxic double, total double"
    )
    strengths = []
    for fold in range(FOLDS + 1):
        toxic, total = (
            F.expr(f"sum(if(fold = {fold}, 0, {name}))") for name in ("toxic", "total")
        )
        strengths.append(_term_strength(toxic, total, base_rate))
    top_terms = (
        counts.groupBy("term")
        .agg(F.array(*strengths).alias("strengths"))
        .filter(F.array_max("strengths") >= MIN_STRENGTH)
        .orderBy(F.array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy().view(np.uint64)
    matrix = (
        top_terms["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FOLDS + 1)
    )
    order = np.argsort(terms)
    return Lexicon(terms[order], np.where(matrix >= MIN_STRENGTH, matrix, 0)[order])
