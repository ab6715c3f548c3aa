"""Machine learning jobs over the employee table and the audit log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.access.audit_log import AuditLog
from reticent.access.catalog import all_targets, named_targets
from reticent.access.history import PolicyHistory
from reticent.access.policy import Policy
from reticent.access.requests import Authorizer, authorize_at_request_time
from reticent.learning.anomalies import daily_activity, rank_anomalous_days
from reticent.learning.features import (
    REQUEST_INPUT_COLUMNS,
    extract_request_features,
    with_statement_features,
    with_time_features,
)
from reticent.learning.misuse import MisuseModel, evaluate_ranking
from reticent.learning.role_mining import (
    MIN_SHARE,
    MIN_USERS,
    mine_roles,
    proposal_summary,
    frequent_targets,
)
from reticent.learning.salaries import SalaryModel, prediction_errors
from reticent.operators.execution import checkpoint, run_concurrently
from reticent.operators.joins import union_by_name
from reticent.personnel.lookups import with_lookups
from reticent.sources.store import Store
from reticent.sources.tables import read_table, read_tables

TRAINING_ENDS = datetime(2025, 5, 1, tzinfo=timezone.utc)


def salary_inference_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out: str = "emp_id % 5 = 0",
) -> DataFrame:
    """Measure how well department and title predict the hidden salary.

    The model is trained without the rows matching `held_out` and then scores every employee.
    `report` compares its holdout error with a baseline that always predicts the median.
    """
    employees = with_lookups(
        *read_tables(spark, data_dir, "employees", "departments", "titles")
    )
    employees = employees.selectExpr("*", f"{held_out} AS is_held_out")
    predictions = SalaryModel.fit(employees.filter("NOT is_held_out")).predict(
        employees
    )
    result = checkpoint(
        predictions.select("emp_id", "is_held_out", "salary", "predicted_salary")
    )
    metrics = prediction_errors(
        result.filter("is_held_out"), result.filter("NOT is_held_out")
    )
    Store(spark, out_dir).write("report", metrics)
    return result


def request_misuse_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_ends: datetime = TRAINING_ENDS,
) -> DataFrame:
    """Train a misuse classifier on labeled requests before `training_ends` and score the audit log.

    Load the saved `model` with `MisuseModel.load` to score new requests. `report` contains
    evaluation metrics for the later labeled requests, which are held out from training.
    """
    store = Store(spark, out_dir)
    audit_log = AuditLog.read(spark, data_dir, [*REQUEST_INPUT_COLUMNS, "flagged"])
    is_training = F.col("flagged").isNotNull() & (F.col("ts") < training_ends)
    features = extract_request_features(
        audit_log, read_table(spark, data_dir, "object_columns")
    )
    features = features.withColumn("is_training", is_training)
    model = MisuseModel.fit(features.filter("is_training"))
    scored = model.score(features)
    holdout_data = scored.filter("flagged IS NOT NULL AND NOT is_training")
    run_concurrently(
        spark,
        lambda: model.save(store),
        lambda: store.write("report", evaluate_ranking(holdout_data)),
    )
    return scored.select("request_id", "is_training", "score")


def role_mining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_users: int = MIN_USERS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Propose least-privilege roles and memberships based on users' authorized requests.

    Every logged request that the current policy allows still succeeds, and no user gains
    privileges. Each row is a role membership, a role permission or a direct grant for a rarely
    used target. `report` compares the proposal with users' current privileges.
    """
    policy = Policy.read(spark, data_dir)
    authorizer, audit_log = run_concurrently(
        spark,
        lambda: Authorizer(policy),
        lambda: AuditLog.read(spark, data_dir, ["principal"]),
    )
    exercised = authorizer.exercised(audit_log).join(
        policy.users, "principal", "left_semi"
    )
    used = checkpoint(named_targets(exercised, all_targets(policy.catalog)).distinct())
    # Unused privileges only matter for targets that could be part of a role.
    candidate_targets = checkpoint(frequent_targets(used, min_users).drop("count"))
    allowed = union_by_name(used, policy.allowed(policy.users, candidate_targets))
    proposal = checkpoint(mine_roles(used, allowed, min_users, min_share))
    current_privileges = policy.bundled_privileges(policy.users).filter(
        "effect = 'ALLOW'"
    )
    Store(spark, out_dir).write(
        "report", proposal_summary(proposal, current_privileges)
    )
    return proposal


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's daily activity by how far it exceeds that of peers with the same roles.

    Denials are based on the policy in effect at request time. Each row includes its peer group,
    its strongest signal and the underlying counts.
    """
    policy = Policy.read(spark, data_dir)
    audit_log, history, memberships = run_concurrently(
        spark,
        lambda: AuditLog.read_with_repeats(spark, data_dir, REQUEST_INPUT_COLUMNS),
        lambda: PolicyHistory(policy),
        lambda: policy.hierarchy.holdings(policy.users),
    )
    # Features and authorization checks both join on statement, so this order reuses one shuffle.
    enriched_requests = with_statement_features(audit_log, policy.catalog).select(
        *audit_log.requests.columns, "reads_secrets", "reads_everything"
    )
    decisions = authorize_at_request_time(
        AuditLog(enriched_requests, audit_log.touches), history
    )
    activity = daily_activity(with_time_features(decisions))
    return rank_anomalous_days(
        activity.join(policy.users.select("principal"), "principal"), memberships
    )
