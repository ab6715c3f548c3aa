"""Misuse classifier trained on historical labeled requests."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import checkpoint, run_concurrently
from reticent.operators.ordering import with_preceding_aggregates
from reticent.sources.store import Store

_LOG_VOLUME_EXPR = "log10(1 + double(greatest(est_rows, 0)))"

# Model features, derived from `extract_request_features` and the principal's label history.
FEATURES = {
    "volume": _LOG_VOLUME_EXPR,
    "volume_squared": f"pow({_LOG_VOLUME_EXPR}, 2)",
    "volume_unknown": "est_rows IS NULL",
    "breadth": "log1p(n_columns)",
    "secrets": "reads_secrets",
    "names": "reads_names",
    "secrets_with_names": "reads_secrets AND reads_names",
    "views": "reads_views",
    "wildcard": "reads_everything",
    "writing": "writes",
    "night": "at_night",
    "weekend": "at_weekend",
    "distance_from_noon": "cos(2 * pi() * (hour(clock) + 0.5) / 24)",
    "anonymous": "principal IS NULL",
    "past_misuse": "(n_flagged + 0.2) / (n_verdicts + 1)",
}
_INTERCEPT = "intercept"


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.expr(f"double({expr})") for name, expr in FEATURES.items()}
    )


def _with_verdict_history(requests: DataFrame, label_counts: DataFrame) -> DataFrame:
    return requests.join(label_counts, "principal", "left").fillna(
        0, ["n_verdicts", "n_flagged"]
    )


@dataclass(frozen=True)
class MisuseModel:
    """Logistic regression on request features and the principal's label history.

    `records` holds per-principal label counts, kept as a DataFrame as it grows with the organization.
    """

    weights: Mapping[str, float]
    records: DataFrame

    @classmethod
    def fit(cls, labeled_requests: DataFrame) -> MisuseModel:
        """Train on request features labeled by `flagged`. Single-class data gives a constant model."""
        labeled_requests = checkpoint(labeled_requests)
        label_counts = checkpoint(
            labeled_requests.groupBy("principal").agg(
                F.expr("count(1) AS n_verdicts"),
                F.expr("count_if(flagged) AS n_flagged"),
            )
        )
        if labeled_requests.select("flagged").distinct().count() < 2:
            return cls({_INTERCEPT: 0.0}, label_counts)
        # Exclude each request's own label from its principal's history to avoid target leakage.
        leave_one_out = _with_verdict_history(
            labeled_requests, label_counts
        ).withColumns(
            {
                "n_verdicts": F.expr("greatest(n_verdicts - 1, 0)"),
                "n_flagged": F.expr("greatest(n_flagged - int(flagged), 0)"),
            }
        )
        assembled = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(_with_features(leave_one_out))
        training_data = checkpoint(
            assembled.selectExpr("features", "double(flagged) AS label")
        )
        lr_model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(
            training_data
        )
        weights = dict(zip(FEATURES, map(float, lr_model.coefficients), strict=True))
        return cls({_INTERCEPT: lr_model.intercept, **weights}, label_counts)

    def score(self, requests: DataFrame) -> DataFrame:
        """Add `score`, the estimated probability of misuse, to requests with extracted features."""
        terms = (
            f"double({weight!r}) * {'1' if name == _INTERCEPT else name}"
            for name, weight in self.weights.items()
        )
        return _with_features(_with_verdict_history(requests, self.records)).selectExpr(
            *requests.columns, f"1 / (1 + exp(-({' + '.join(terms)}))) AS score"
        )

    def save(self, store: Store) -> None:
        """Save the model, writing the weights last so `load` never finds them without `records`."""
        version = store.next_version("model/records")
        store.write("model/records", self.records, version)
        select_list = ", ".join(
            f"double({weight!r}) AS {name}" for name, weight in self.weights.items()
        )
        store.write("model/weights", store.spark.sql(f"SELECT {select_list}"), version)

    @classmethod
    def load(cls, store: Store) -> MisuseModel:
        version = store.next_version("model/weights") - 1
        weights, label_counts = run_concurrently(
            store.spark,
            lambda: store.read("model/weights", version).first().asDict(),
            lambda: store.read("model/records", version),
        )
        return cls(weights, label_counts)


def evaluate_ranking(scored: DataFrame) -> DataFrame:
    """Return one row with the count of each label and the exact area under the ROC curve."""
    score_counts = scored.groupBy("score").agg(
        F.expr("count_if(flagged) AS n_flagged"),
        F.expr("count_if(NOT flagged) AS n_cleared"),
    )
    return with_preceding_aggregates(
        score_counts, [], ["score"], cleared_below=("sum", "n_cleared")
    ).selectExpr(
        "coalesce(sum(n_flagged), 0) AS flagged_requests",
        "coalesce(sum(n_cleared), 0) AS cleared_requests",
        "try_divide(sum(n_flagged * (cleared_below + n_cleared / 2)),"
        " double(sum(n_flagged)) * sum(n_cleared)) AS area_under_roc",
    )
