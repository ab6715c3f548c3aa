"""Prediction of hidden salaries from columns readable by all users."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import checkpoint
from reticent.operators.joins import null_safe_join

# Feature columns in fitting order (coarse to fine), each with the clipping threshold for an
# employee's log-salary residual. Clipping limits the influence of outliers.
FACTORS = {"grade": 2.0, "division": 0.5, "title": 0.5, "dept_id": 0.3}

# Shrink each effect toward zero as if its group had this many extra rows with zero residual.
_PRIOR_SAMPLE_SIZE = 1.5

# Signed log transform, which handles zero and negative salaries, and its inverse.
_SIGNED_LOG_EXPR = "sign(salary) * log1p(abs(salary))"
_INVERSE_SIGNED_LOG_EXPR = (
    "coalesce(sign(log_prediction) * expm1(abs(log_prediction)), 0)"
)


@dataclass(frozen=True)
class SalaryModel:
    """Multiplicative model: a base salary times factors for grade, division, title and department.

    There are too many departments for a coefficient vector, so each column's `effects` are stored
    as a DataFrame, fitted with one aggregation over the residuals from the preceding columns.
    """

    log_base: float | None
    effects: Sequence[DataFrame] = ()

    @classmethod
    def fit(cls, training_data: DataFrame) -> SalaryModel:
        log_salaries = checkpoint(
            training_data.selectExpr(*FACTORS, f"{_SIGNED_LOG_EXPR} AS log_salary")
        )
        model = cls(log_salaries.selectExpr("avg(log_salary)").first()[0])
        for column, limit in FACTORS.items():
            clipped_residual = (
                f"least(greatest(log_salary - log_prediction, {-limit}), {limit})"
            )
            effect = F.expr(
                f"sum({clipped_residual}) / (count(1) + {_PRIOR_SAMPLE_SIZE}) AS effect"
            )
            effects = checkpoint(
                model._with_log_prediction(log_salaries).groupBy(column).agg(effect)
            )
            model = cls(model.log_base, [*model.effects, effects])
        return model

    def _with_log_prediction(self, employees: DataFrame) -> DataFrame:
        employees = employees.withColumn(
            "log_prediction", F.lit(self.log_base).cast("double")
        )
        for column, effects in zip(FACTORS, self.effects, strict=False):
            adjusted_prediction = F.expr("log_prediction + coalesce(effect, 0)")
            employees = null_safe_join(employees, effects, [column], "left")
            employees = employees.withColumn(
                "log_prediction", adjusted_prediction
            ).drop("effect")
        return employees

    def predict(self, employees: DataFrame) -> DataFrame:
        """Add `predicted_salary`. Unseen values have no effect; an untrained model predicts 0."""
        return self._with_log_prediction(employees).selectExpr(
            *employees.columns, f"{_INVERSE_SIGNED_LOG_EXPR} AS predicted_salary"
        )


def prediction_errors(holdout_data: DataFrame, training_data: DataFrame) -> DataFrame:
    """Return one row with the holdout mean absolute errors of the model and a median baseline."""
    median = training_data.selectExpr("percentile_approx(salary, 0.5)").scalar()
    return holdout_data.withColumn("median_salary", median).selectExpr(
        "count(1) AS held_out_employees",
        "avg(abs(salary - predicted_salary)) AS model_error",
        "avg(abs(double(salary - median_salary))) AS median_error",
    )
