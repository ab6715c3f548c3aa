"""Summarize all security review findings for a policy in a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access import views
from reticent.access.catalog import all_targets, select_targets
from reticent.access.policy import Policy
from reticent.dependencies.closure import Dependencies
from reticent.dependencies.views import ViewInference
from reticent.operators.execution import checkpoint, run_concurrently
from reticent.operators.joins import union_by_name
from reticent.plans.repairs import is_release

# Findings triggered by holding a single privilege.
_RISKY_PRIVILEGE = """CASE (privilege, object_name)
    WHEN ('SELECT', 'admin_map') THEN 'map'
    WHEN ('INSERT', 'employees') THEN 'insert'
    WHEN ('CREATE VIEW', '*') THEN 'create_view' END"""


def _find_rejected_view_readers(policy: Policy) -> DataFrame:
    rejected_views = ViewInference(
        policy.catalog, Dependencies(policy.catalog)
    ).rejected
    columns = checkpoint(
        policy.catalog.join(rejected_views, "object_name", "left_semi")
    )
    readable_columns = policy.allowed(policy.users, select_targets(columns))
    readable_counts = readable_columns.groupBy("principal", "object_name").count()
    return readable_counts.join(
        columns.groupBy("object_name").count(), ["object_name", "count"]
    )


def count_findings(policy: Policy, name: str) -> DataFrame:
    """Count the affected users per `finding` and `object_name`, in a column called `name`.

    Findings describe what a user can do. 'bypass': read a denied column through a non-release view.
    'inference': read all columns of a view that determines a hidden sensitive attribute.
    'linkage': join a view of sensitive data to a view of names. 'map': read the pseudonym map.
    'insert': add employees. 'create_view': define views.
    """
    risky_targets = all_targets(policy.catalog).filter(
        f"{_RISKY_PRIVILEGE} IS NOT NULL"
    )
    privilege_findings = policy.allowed(policy.users, risky_targets)
    bypass_findings, inference_findings, linkage_findings = run_concurrently(
        policy.catalog.sparkSession,
        lambda: views.find_direct_bypasses(policy, ~is_release()),
        lambda: _find_rejected_view_readers(policy),
        lambda: views.find_users_with_linkable_views(policy),
    )
    findings = union_by_name(
        privilege_findings.selectExpr(
            f"{_RISKY_PRIVILEGE} AS finding", "object_name", "principal"
        ),
        bypass_findings.selectExpr(
            "'bypass' AS finding", "view_name AS object_name", "principal"
        ),
        inference_findings.selectExpr(
            "'inference' AS finding", "object_name", "principal"
        ),
        linkage_findings.selectExpr("'linkage' AS finding", "object_name", "principal"),
    )
    return findings.groupBy("finding", "object_name").agg(
        F.count_distinct("principal").alias(name)
    )
