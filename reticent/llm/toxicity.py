"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.llm.arrays import RaggedArray, concat_ranges
from reticent.llm.batches import select_id_and_text, map_chunks
from reticent.llm.labels import sample_labels
from reticent.llm.lexicon import (
    FOLDS,
    LOOK_ALIKES,
    Lexicon,
    learn_lexicon,
    normalize_words,
)
from reticent.llm.words import Words, byte_mask, byte_class_ratios, lower_case
from reticent.operators.execution import checkpoint, spread

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine euch "
    "tu toi ton ta tes vous votre tú usted ustedes vosotros"
)
_PROXIMITY_WORDS = 5

# Lexicon matches are counted above each of these strength thresholds.
_TIER_THRESHOLDS = (0, 0.55, 0.75, 0.9)

# Additive smoothing: rates are computed as if each text had this many extra non-toxic words.
_PRIOR_WORDS = 10

# Isotonic calibration produces many ties. Blending in the raw score at this weight keeps the ranking.
_TIE_BREAK = 1e-3

FEATURES = (
    "any_term_density",
    "fair_term_density",
    "strong_term_density",
    "certain_term_density",
    "second_person_density",
    "addressed_term_density",
    "disguised_word_rate",
    "stretched_word_rate",
    "spaced_letter_rate",
    "term_strength_density",
    "strongest_term",
    "capital_share",
    "exclamation_share",
    "punctuation_share",
)


def _proximity_mask(words: RaggedArray, is_target: np.ndarray) -> np.ndarray:
    """Return a mask of words within `_PROXIMITY_WORDS` of a target word in the same text."""
    positions = np.flatnonzero(is_target)
    rows = np.searchsorted(words.bounds, positions, "right") - 1
    starts = np.maximum(positions - _PROXIMITY_WORDS, words.bounds[rows])
    ends = np.minimum(positions + _PROXIMITY_WORDS + 1, words.bounds[rows + 1])
    mask = np.zeros(len(is_target), bool)
    mask[concat_ranges(starts, ends - starts)] = True
    return mask


def _containing_words_mask(
    words: Words, is_match_start: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of words that fully contain a match of `size` bytes."""
    offsets = np.flatnonzero(is_match_start)
    word_indices = np.searchsorted(words.starts, offsets, "right") - 1
    mask = np.zeros(len(words.starts), bool)
    mask[word_indices[offsets + size <= np.append(words.ends, 0)[word_indices]]] = True
    return mask


def _detect_obfuscations(
    lowercased: RaggedArray, words: Words, rows: np.ndarray
) -> list[np.ndarray]:
    """Return masks for leetspeak ("l0ser"), elongation ("looooser") and spacing ("l o s e r")."""
    data = lowercased.values
    is_letter = byte_mask(data, string.ascii_lowercase)
    is_look_alike = byte_mask(data, LOOK_ALIKES)
    is_mixed = (is_letter[:-1] & is_look_alike[1:]) | (
        is_look_alike[:-1] & is_letter[1:]
    )
    is_tripled = is_letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    is_single = words.ends - words.starts == 1
    is_spaced = np.zeros(len(rows), bool)
    is_spaced[2:] = (
        is_single[2:] & is_single[1:-1] & is_single[:-2] & (rows[2:] == rows[:-2])
    )
    return [
        _containing_words_mask(words, is_mixed, 2),
        _containing_words_mask(words, is_tripled, 3),
        is_spaced,
    ]


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> np.ndarray:
    """Return one row of `FEATURES` per text, computed without truncation."""
    lowercased = lower_case(texts)
    words = normalize_words(lowercased)
    word_hashes = words.hashed()
    strengths = lexicon.word_strengths(words, folds)
    rows = word_hashes.rows
    matches = np.flatnonzero(strengths)
    pronoun_hashes = (
        normalize_words(lower_case(pa.array([_SECOND_PERSON]))).hashed().values
    )
    is_second_person = np.isin(word_hashes.values, pronoun_hashes)
    feature_masks = [
        *(strengths > threshold for threshold in _TIER_THRESHOLDS),
        is_second_person,
        (strengths > _TIER_THRESHOLDS[1])
        & _proximity_mask(word_hashes, is_second_person),
        *_detect_obfuscations(lowercased, words, rows),
    ]
    strength_sum, max_strength = np.zeros((2, len(texts)))
    np.add.at(strength_sum, rows[matches], strengths[matches] ** 4)
    np.maximum.at(max_strength, rows[matches], strengths[matches])
    totals = np.column_stack((*map(word_hashes.count, feature_masks), strength_sum))
    char_classes = (string.ascii_uppercase, "!?", string.punctuation)
    ratios = byte_class_ratios(RaggedArray.from_binary(texts), char_classes)
    return np.column_stack(
        (totals / (word_hashes.lengths[:, None] + _PRIOR_WORDS), max_strength, ratios)
    )


def _featurize_batch(lexicon: Lexicon, batch: pa.RecordBatch) -> dict:
    features = extract_dense_features(batch["text"], lexicon, batch["fold"].to_numpy())
    columns = dict(zip(batch.column_names, batch.columns))
    return columns | {"features": RaggedArray.from_matrix(features).to_lists()}


def _with_features(
    df: DataFrame, lexicon: Lexicon, passthrough_schema: str
) -> DataFrame:
    features_df = map_chunks(
        df,
        partial(_featurize_batch, lexicon),
        f"{passthrough_schema}, features array<double>",
    )
    return features_df.withColumn("features", array_to_vector("features"))


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    raw_score = vector_to_array("probability")[1].alias("raw")
    return trees.transform(features_df).select(*features_df.columns, raw_score)


@dataclass(frozen=True)
class ToxicityModel:
    """Trained toxicity model. Falls back to `base_rate` unless trained on both classes."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the probability `score` and `predicted` (1 if `score` >= 0.5) per row.

        The score depends only on the full text. Null text is treated as empty, and rows with a
        null or duplicate `doc_id` are scored normally. Other columns are ignored and no shuffle
        is required. Empty input gives empty output.
        """
        texts_df = select_id_and_text(docs).withColumn("fold", F.lit(FOLDS))
        if self.trees is None:
            scored_df = texts_df.withColumn("score", F.lit(self.base_rate))
        else:
            raw_scores_df = _with_raw_score(
                _with_features(texts_df, self.lexicon, "doc_id long"), self.trees
            )
            blended_score = (1 - _TIE_BREAK) * F.col("prediction") + _TIE_BREAK * F.col(
                "raw"
            )
            scored_df = self.calibration.transform(raw_scores_df).withColumn(
                "score", blended_score
            )
        return scored_df.selectExpr("doc_id", "score", "int(score >= 0.5) AS predicted")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 20_000,
    max_terms: int = 100_000,
    trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a model on `labels.toxic` (0 or 1), sampling at most `max_labelled_rows` documents.

    Folds are assigned by text hash so that duplicates share a fold. Each fold is featurized with
    an out-of-fold lexicon. One fold is held out for calibration and the trees are trained on the
    rest; if either split lacks a class, both use all rows. Missing and conflicting labels are
    dropped. With a single class, every score equals its label. With no labels, every score is 0.
    """
    labelled_df = select_id_and_text(docs).join(
        sample_labels(labels, "toxic", max_labelled_rows), "doc_id"
    )
    sample_df = checkpoint(
        spread(labelled_df, "doc_id").withColumn(
            "fold", F.expr(f"int(pmod(xxhash64(text), {FOLDS}))")
        )
    )
    split_label_counts = (
        sample_df.groupBy(F.col("fold") == 0, "label").count().collect()
    )
    n_rows = sum(row["count"] for row in split_label_counts)
    base_rate = sum(row["label"] * row["count"] for row in split_label_counts) / max(
        n_rows, 1
    )
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    lexicon = learn_lexicon(sample_df, base_rate, max_terms)
    # Boosting runs one job per level of each tree, so it is fastest with few partitions.
    features_df = checkpoint(
        _with_features(sample_df, lexicon, "doc_id long, label double, fold int")
        .repartition(n_rows // 50_000 + 1)
        .sortWithinPartitions("doc_id")
    )
    train_filter, holdout_filter = (
        ("fold != 0", "fold = 0") if len(split_label_counts) == 4 else ("true", "true")
    )
    gbt_model = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=n_rows // 1000 + 2,
        featureSubsetStrategy="0.6",
        seed=0,
    ).fit(features_df.filter(train_filter))
    holdout_df = _with_raw_score(features_df.filter(holdout_filter), gbt_model)
    calibration = IsotonicRegression(featuresCol="raw").fit(holdout_df)
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)
