"""Authorization of logged requests and attempted writes.

A request is `denied` if it references a denied target. Otherwise it is `no_grant` if any of
its targets is unknown or not allowed, or if it has no targets. Otherwise it is `allowed`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reticent.access.audit_log import AuditLog
from reticent.access.catalog import ENTRY_KEYS, TARGET_KEYS, all_targets
from reticent.access.history import PolicyHistory
from reticent.access.policy import Policy
from reticent.operators.execution import (
    checkpoint_as_table,
    run_concurrently,
    checkpoint_lookup_table,
    measure,
)
from reticent.operators.joins import join_through, build_link_masks

_DECISION_KEYS = ["principal", "statement"]


def _decision_expr(
    allowed_label: str = "allowed", lacks_grant: str = "bool_or(is_deny IS NULL)"
) -> Column:
    """Build the expression that aggregates matched policy entries into a `decision`."""
    return F.expr(
        f"CASE WHEN bool_or(is_deny) THEN 'denied' WHEN {lacks_grant} THEN 'no_grant'"
        f" ELSE '{allowed_label}' END AS decision"
    )


def _decide_statements(matched_rules: DataFrame) -> DataFrame:
    """Return the decision for each principal and statement, omitting `no_grant` results."""
    return (
        matched_rules.repartition(*_DECISION_KEYS)
        .groupBy(*_DECISION_KEYS, "target", "n_named", "n_checks")
        .agg(F.expr("bool_or(is_deny) AS is_deny"))
        .groupBy(*_DECISION_KEYS)
        .agg(
            _decision_expr(lacks_grant="count(1) < max(n_checks)"),
            F.expr("sum(if(is_deny, n_named, 0)) AS denied_targets"),
        )
        .filter("decision <> 'no_grant'")
    )


def _with_decisions(log: AuditLog, decisions: DataFrame) -> DataFrame:
    joined = log.requests.join(decisions, _DECISION_KEYS, "left")
    return joined.fillna({"decision": "no_grant", "denied_targets": 0})


class Authorizer:
    """Evaluates requests against a policy snapshot that is prepared once and reused.

    Each principal's distinct statements are evaluated once, against that principal's own roles.
    The full privilege table is never materialized, and each `target` is encoded as a numeric ID.
    """

    def __init__(self, policy: Policy):
        holdings, rules = policy.holdings_and_rules()
        targets = build_link_masks(rules.rows, TARGET_KEYS, "holder")
        self._holdings, self._targets = run_concurrently(
            holdings.sparkSession,
            lambda: measure(holdings.drop("depth")),
            lambda: checkpoint_lookup_table(
                targets.withColumn("target", F.monotonically_increasing_id())
            ),
        )
        rules_with_target_ids = rules.rows.join(self._targets, TARGET_KEYS)
        self._rules = measure(
            rules_with_target_ids.select("holder", "target", "is_deny")
        )
        self._bundles = policy.bundles

    def _rules_met(self, log: AuditLog) -> DataFrame:
        """Join each principal's statements to that principal's rules on the accessed targets."""
        accessed_bundles = self._bundles.touched(log.touches, "statement")
        # Window partitions are small: about one bundle per access, and a statement's accesses fit in one row.
        n_checks = F.count("*").over(Window.partitionBy("statement"))
        checks = (
            accessed_bundles.withColumn("n_checks", n_checks)
            .join(self._targets, TARGET_KEYS)
            .drop(*TARGET_KEYS)
        )
        requests = log.requests
        if requests.columns != _DECISION_KEYS:
            requests = requests.select(*_DECISION_KEYS).distinct()
        request_checks = requests.join(checkpoint_lookup_table(checks), "statement")
        return join_through(request_checks, self._holdings, self._rules, "holder")

    def decide(self, log: AuditLog) -> DataFrame:
        """Return the logged requests with their `decision` and `denied_targets` count."""
        return _with_decisions(
            log, checkpoint_lookup_table(_decide_statements(self._rules_met(log)))
        )

    def decide_with_reasons(self, log: AuditLog) -> tuple[DataFrame, DataFrame]:
        """Like `decide`, but also return the `holder` and target of grants used by allowed requests."""
        matched_rules = checkpoint_as_table(self._rules_met(log))
        decisions = checkpoint_lookup_table(_decide_statements(matched_rules))
        used_grants = matched_rules.join(
            decisions.filter("decision = 'allowed'"), _DECISION_KEYS, "left_semi"
        )
        reasons = (
            used_grants.select("holder", "target")
            .distinct()
            .join(self._targets, "target")
        )
        return _with_decisions(log, decisions), reasons.select("holder", *TARGET_KEYS)

    def exercised(self, log: AuditLog) -> DataFrame:
        """Return the distinct targets accessed by each principal's allowed requests."""
        allowed = _decide_statements(self._rules_met(log)).filter(
            "decision = 'allowed'"
        )
        return allowed.join(log.touches, "statement").select(*ENTRY_KEYS).distinct()


def authorize_at_request_time(log: AuditLog, history: PolicyHistory) -> DataFrame:
    """Return each distinct logged request with its `decision` under the policy as of its `ts`.

    The `statement` column is long and does not compress, so it is dropped after the lookup join.
    """
    checks = checkpoint_lookup_table(history.bundles.touched(log.touches, "statement"))
    attempts = checkpoint_as_table(
        log.requests.join(checks, "statement").drop("statement")
    )
    matched_entries = history.entries_met(attempts, history.bundles.targets)
    return matched_entries.groupBy(*log.requests.drop("statement").columns).agg(
        _decision_expr()
    )


def authorize_writes(
    changes: DataFrame, object_name: str, history: PolicyHistory
) -> DataFrame:
    """Return each distinct change to `object_name` with its access `decision` as of write time."""
    attempts = changes.withColumns(
        {
            "privilege": F.col("op"),
            "object_name": F.lit(object_name),
            "column_name": F.lit("*"),
        }
    )
    targets = all_targets(history.catalog.filter(F.col("object_name") == object_name))
    write_targets = targets.filter("privilege IN ('INSERT', 'UPDATE', 'DELETE')")
    matched_entries = history.entries_met(attempts, write_targets)
    return matched_entries.groupBy(*changes.columns).agg(_decision_expr("accepted"))
