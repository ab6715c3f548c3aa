"""Semi-supervised quality classification by co-training (Blum and Mitchell 1998).

One classifier uses only the text and the other only the page metadata. In each round, both score
the whole unlabelled corpus, and their most confident predictions become pseudo-labels for the
other view. Both are calibrated on held-out true labels, so an uninformative view is never
confident and does not affect the result. Their log-odds are combined assuming that the views are
conditionally independent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reticent.llm.arrays import RaggedArray
from reticent.llm.batches import limit_arrow_batches, text_bytes
from reticent.llm.labels import sample_labels
from reticent.llm.quality_views import (
    Scorer,
    content_features,
    content_view,
    fit_logistic,
    fit_naive_bayes,
    metadata_view,
    sigmoid,
)
from reticent.operators.execution import checkpoint_as_table

_LEARNERS = {"content": fit_logistic, "metadata": fit_naive_bayes}
_SCORES = ("quality_score", "content_score", "metadata_score")
_FOLDS = 4

# Maximum sample weight of a pseudo-label. Their total weight is capped at that of the true labels.
_PSEUDO_LABEL_WEIGHT = 0.5


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _constant_scorer(log_odds: float) -> Scorer:
    return lambda features: np.full(len(features), log_odds)


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table, prior: float
) -> Scorer:
    """Fit a log-odds scorer for one view, calibrated by Platt scaling of out-of-fold scores."""
    if len(labelled) < _FOLDS or len(labelled["label"].unique()) < 2:
        return _constant_scorer(prior)
    rows = pa.concat_tables([labelled, pseudo_labelled], promote_options="permissive")
    features = _to_matrix(rows[view])
    labels = rows["label"].to_numpy()
    num_labelled = len(labelled)
    weights = np.ones(len(rows))
    weights[num_labelled:] = min(
        _PSEUDO_LABEL_WEIGHT, num_labelled / max(len(pseudo_labelled), 1)
    )
    folds = np.where(
        np.arange(len(rows)) < num_labelled, np.arange(len(rows)) % _FOLDS, -1
    )

    fit: Callable[..., Scorer] = _LEARNERS[view]
    oof_scores = np.zeros((len(rows), 1))
    for test in (folds == fold for fold in range(_FOLDS)):
        oof_scores[test, 0] = fit(features[~test], labels[~test], weights[~test])(
            features[test]
        )
    calibrate = fit_logistic(
        oof_scores[:num_labelled], labels[:num_labelled], weights[:num_labelled]
    )
    low, high = calibrate(np.array([[0.0], [1.0]]))
    if high <= low:
        return _constant_scorer(prior)
    scorer = fit(features, labels, weights)
    return lambda x: calibrate(scorer(x)[:, None])


@dataclass(frozen=True)
class QualityModel:
    """Calibrated scorers for the content and metadata views.

    `prior` is the base rate as log-odds, and `taught` counts the pseudo-labels each view received.
    """

    content: Scorer
    metadata: Scorer
    prior: float
    categories: Sequence[str]
    sizes: Sequence[str]
    taught: tuple[int, int] = (0, 0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the probabilities `content_score`, `metadata_score` and `quality_score` to `docs`.

        Also adds `keep`, which is true if `quality_score` is at least 0.5. Existing columns with
        these four names are replaced and all others pass through, without a shuffle. Text that is
        null or has no words gets quality 0, and null metadata is treated as an ordinary value.
        Every row is scored on its full text, regardless of `doc_id`. Empty input returns no rows.
        """

        @F.arrow_udf("array<double>")
        def predict_proba(texts: pa.Array, metadata_features: pa.Array) -> pa.Array:
            features = content_features(texts)
            content = self.content(features)
            metadata = self.metadata(_to_matrix(metadata_features))
            scores = sigmoid(
                np.column_stack((content + metadata - self.prior, content, metadata))
            )
            scores[:, 0] *= features[:, -1]
            return RaggedArray.from_matrix(scores).to_lists()

        limit_arrow_batches(docs.sparkSession)
        scores = predict_proba(text_bytes(), metadata_view(self.categories, self.sizes))
        scored = docs.withColumns({name: scores[i] for i, name in enumerate(_SCORES)})
        return scored.withColumn("keep", F.col("quality_score") >= 0.5)


def _select_confident_rows(
    unlabelled: DataFrame, model: QualityModel, confidence: float, limit: int
) -> pa.Table:
    """Collect up to `limit` of the most confident rows per `teacher` view and `label`."""

    @F.arrow_udf("array<double>")
    def predict_log_odds(content: pa.Array, metadata: pa.Array) -> pa.Array:
        view_scores = model.content(_to_matrix(content)), model.metadata(
            _to_matrix(metadata)
        )
        return RaggedArray.from_matrix(np.column_stack(view_scores)).to_lists()

    log_odds = predict_log_odds("content", "metadata")
    rank_window = Window.partitionBy("teacher", "label").orderBy(
        F.abs("odds").desc(), "draw"
    )
    return (
        unlabelled.select("*", F.posexplode(log_odds).alias("teacher", "odds"))
        .filter(F.abs("odds") >= math.log(confidence / (1 - confidence)))
        .filter(F.signum("odds") * (F.col("odds") - model.prior) >= 1)
        .withColumn("label", (F.col("odds") > 0).cast("double"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= limit)
        .toArrow()
        .sort_by([("label", "ascending"), ("rank", "ascending")])
    )


def cotrain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("source", "lang"),
    sizes: Sequence[str] = ("n_chars",),
    num_rounds: int = 3,
    rows_per_round: int = 300,
    confidence: float = 0.95,
    max_labelled_rows: int = 50_000,
) -> QualityModel:
    """Train a model of `labels.quality` (1 = good, 0 = bad) on the text and metadata of `docs`.

    `categories` and `sizes` name the metadata columns. The views are fitted on a sample of at
    most `max_labelled_rows` plus the pseudo-labels. In each of the `num_rounds` rounds, the limit
    on pseudo-labels per view and class grows by `rows_per_round`. A pseudo-label needs a
    probability of at least `confidence` and must be clearly more likely than under the base rate
    alone. Ties are broken by a hash of `doc_id`.

    If there are no labels or only one class, both views predict the smoothed base rate.
    """
    limit_arrow_batches(docs.sparkSession)
    views = checkpoint_as_table(
        docs.select(
            F.col("doc_id").cast("long"),
            content_view().alias("content"),
            metadata_view(categories, sizes).alias("metadata"),
        )
        .join(sample_labels(labels, "quality", max_labelled_rows), "doc_id", "left")
        .select(F.xxhash64("doc_id").alias("draw"), "content", "metadata", "label")
    )
    labelled = views.filter("label IS NOT NULL").toArrow().sort_by("draw")
    num_positive = labelled["label"].to_numpy().sum()
    prior = math.log((num_positive + 1) / (len(labelled) - num_positive + 1))
    initial_scorers = (
        _fit_view(view, labelled, labelled[:0], prior) for view in _LEARNERS
    )
    model = QualityModel(*initial_scorers, prior, categories, sizes)
    for round_number in range(1, num_rounds + 1):
        limit = round_number * rows_per_round
        confident = _select_confident_rows(
            views.filter("label IS NULL"), model, confidence, limit
        )
        from_content, from_metadata = (
            confident.filter(pc.field("teacher") == i) for i in (0, 1)
        )
        model = replace(
            model,
            content=_fit_view("content", labelled, from_metadata, prior),
            metadata=_fit_view("metadata", labelled, from_content, prior),
            taught=(len(from_metadata), len(from_content)),
        )
    return model
