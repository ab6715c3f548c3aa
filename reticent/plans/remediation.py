"""Jobs that remediate security review findings and produce deployable tables.

Each job leaves its inputs unchanged, writes the updated logs and catalog under the input table
names, and evaluates the result from the stored output. The jobs are idempotent: rerunning one on
its own output finds nothing more to change.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.access import audits, views
from reticent.access.audit_log import AuditLog
from reticent.access.catalog import COLUMN_KEYS, select_targets
from reticent.access.logs import append_to_log, build_revoke_ops
from reticent.access.policy import Policy
from reticent.access.requests import Authorizer
from reticent.aggregates.guards import PUBLISHED_COLUMN_NAMES, guarded_averages
from reticent.dependencies.closure import Dependencies
from reticent.dependencies.views import ViewInference
from reticent.linkage import releases
from reticent.operators.execution import (
    checkpoint,
    run_concurrently,
    require_empty,
    with_small_broadcasts,
)
from reticent.plans import repairs
from reticent.plans.findings import count_findings
from reticent.plans.jobs import RESULT_TABLE
from reticent.sources.store import Store
from reticent.sources.tables import read_tables


def _persist_policy(store: Store, policy: Policy) -> Policy:
    """Write the policy log and catalog, and return `policy` backed by the stored copies."""
    log, catalog = run_concurrently(
        store.spark,
        lambda: store.write("policy_log", policy.policy_log),
        lambda: store.write("object_columns", policy.catalog),
    )
    return replace(policy, policy_log=log, catalog=catalog)


def _publish_releases(store: Store, data_dir: str) -> None:
    employees, old_map = read_tables(store.spark, data_dir, "employees", "admin_map")
    new_map = releases.store_fresh_map(
        store, employees, old_map, store.next_version(RESULT_TABLE)
    )
    releases.publish_unlinkable(store, employees, new_map, repairs.RELEASE_VIEWS)
    averages = guarded_averages(employees, ["dept_id"], "salary").withColumnsRenamed(
        PUBLISHED_COLUMN_NAMES
    )
    releases.publish_releases(store, {repairs.RELEASE_VIEWS["averages"]: averages})


def _measure_exposure(policy: Policy, objects: DataFrame, suffix: str) -> DataFrame:
    """Count each object's active policy entries and the users who can read any of its columns."""
    columns = policy.catalog.join(objects, "object_name", "left_semi")
    readers_by_object = policy.allowed(policy.users, select_targets(columns)).groupBy(
        "object_name"
    )
    entry_counts = policy.entries.groupBy("object_name").agg(
        F.expr(f"count(1) AS entries_{suffix}")
    )
    reader_counts = readers_by_object.agg(
        F.expr(f"count(DISTINCT principal) AS readers_{suffix}")
    )
    return entry_counts.join(reader_counts, "object_name", "full")


def replace_keyed_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    audience: str = "all_staff",
) -> DataFrame:
    """Replace the name and salary views keyed by the real employee ID with safe releases.

    The keyed views and all downstream views are dropped from `policy_log` and `object_columns`.
    Names and salaries keyed by new pseudonyms, and guarded department averages, are written to
    `public/`, and `audience` becomes the only principal with a policy entry on them. Returns
    each affected view with its entry and reader counts, before and after.
    """
    store = Store(spark, out_dir)
    old_policy = Policy.read(spark, data_dir)
    (new_policy, actions), *_ = run_concurrently(
        spark,
        lambda: repairs.replace_keyed_views(old_policy, audience),
        lambda: _publish_releases(store, data_dir),
        lambda: old_policy.hierarchy.role_paths,
    )
    report = actions
    for suffix, policy in {
        "before": old_policy,
        "after": _persist_policy(store, new_policy),
    }.items():
        report = report.join(
            _measure_exposure(policy, actions, suffix), "object_name", "left"
        )
    count_columns = [
        "entries_before",
        "entries_after",
        "readers_before",
        "readers_after",
    ]
    report = report.fillna(0).selectExpr(
        "object_name AS view_name", "action", *count_columns
    )
    return store.write(RESULT_TABLE, report)


def _verify_replacements(policy: Policy, kept: DataFrame) -> None:
    safe_view_names = (
        repairs.rename_to_safe_views(kept).select("object_name").distinct()
    )
    is_replacement = F.col("object_name").startswith(repairs.SAFE_PREFIX)

    def verify_no_bypass() -> None:
        bypasses = views.find_direct_bypasses(policy, is_replacement)
        replacement_bypasses = bypasses.join(
            safe_view_names.toDF("view_name"), "view_name"
        )
        require_empty(replacement_bypasses, "a replacement exposes a denied column")

    def verify_no_inference() -> None:
        columns = policy.catalog.join(safe_view_names, "object_name", "left_semi")
        rejected_views = ViewInference(columns, Dependencies(policy.catalog)).rejected
        require_empty(rejected_views, "a replacement determines a hidden secret")

    run_concurrently(policy.catalog.sparkSession, verify_no_bypass, verify_no_inference)


@with_small_broadcasts
def publish_secure_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the views that expose a denied column or determine a hidden one, and audit again.

    The grants that cause each leak are revoked. A leaking view gets a replacement `safe.<view>`
    without the columns that enable a 'bypass' or an 'inference', and its revoked grants and its
    denials are copied over. Writes `policy_log` and `object_columns`. Returns each column of
    those views with its `outcome` and, if 'kept', its number of `readers` in the replacement.
    """
    store = Store(spark, out_dir)
    new_policy, outcomes = repairs.secure_views(Policy.read(spark, data_dir))
    stored_policy = _persist_policy(store, new_policy)
    kept = outcomes.filter("outcome = 'kept'")
    _verify_replacements(stored_policy, kept)
    permissions = stored_policy.allowed(
        stored_policy.users, select_targets(repairs.rename_to_safe_views(kept))
    )
    reader_counts = permissions.groupBy(*COLUMN_KEYS).agg(F.expr("count(1) AS readers"))
    view_columns = repairs.rename_to_safe_views(
        outcomes.withColumn("view_name", F.col("object_name"))
    )
    report = view_columns.join(reader_counts, COLUMN_KEYS, "left").fillna(
        0, ["readers"]
    )
    return store.write(
        RESULT_TABLE, report.select("view_name", "column_name", "outcome", "readers")
    )


def least_privilege_remediation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Revoke every grant that no permitted request used, and verify that no decision changes.

    Writes a new `policy_log` and replays the full audit log against it. Returns the revoked
    entries, with the users who held each and those of them who lose some access that it covered.
    """
    store = Store(spark, out_dir)
    old_policy = Policy.read(spark, data_dir)
    authorizer, audit_log = run_concurrently(
        spark,
        lambda: Authorizer(old_policy),
        lambda: AuditLog.read(spark, data_dir, ["principal"]),
    )
    decisions, used_grants = authorizer.decide_with_reasons(audit_log)
    unused_grants = checkpoint(audits.unused_grants(old_policy, used_grants))
    new_log = store.write(
        "policy_log",
        append_to_log(old_policy.policy_log, build_revoke_ops(unused_grants)),
    )
    new_policy = old_policy.with_policy_log(new_log)

    def verify_decisions_unchanged() -> None:
        changed_decisions = (
            Authorizer(new_policy).decide(audit_log).exceptAll(decisions)
        )
        require_empty(
            changed_decisions,
            "a request is decided differently without the unused grants",
        )

    impact, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            audits.revocation_impact(old_policy, new_policy, unused_grants)
        ),
        verify_decisions_unchanged,
    )
    return store.write(RESULT_TABLE, impact)


@with_small_broadcasts
def deploy_security_repairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    member: str = "roster_leads",
    role: str = "roster_writers",
    audience: str = "all_staff",
) -> DataFrame:
    """Combine all repairs into one policy log, membership log and catalog, and count findings.

    Applies the repairs sequentially: remove `member` from `role`; deny `audience` the
    pseudonym map and CREATE VIEW; replace the keyed releases; replace the other leaking views.
    Returns the number of affected users per finding type and object, before and after. Some
    findings may remain, since database-wide grants are left for manual review.
    """
    store = Store(spark, out_dir)
    old_policy = Policy.read(spark, data_dir)

    def deploy() -> DataFrame:
        membership_log = repairs.revoke_membership(
            old_policy.hierarchy.membership_log, member, role
        )
        policy = old_policy.with_membership_log(
            store.write("membership_log", membership_log)
        )
        policy = policy.with_policy_log(
            repairs.deny_map_access(policy.policy_log, audience)
        )
        policy, _ = repairs.replace_keyed_views(policy, audience)
        policy, outcomes = repairs.secure_views(policy, spare_releases=True)
        stored_policy = _persist_policy(store, policy)
        new_grants = stored_policy.entries.filter("op = 'GRANT'").join(
            old_policy.policy_log, "seq", "left_anti"
        )
        grantees = new_grants.select("principal").distinct()
        dangling_grants = audits.dangling_entries(
            new_grants, grantees, stored_policy.catalog
        )
        require_empty(dangling_grants, "a new grant names an unknown object or column")
        finding_counts, _ = run_concurrently(
            spark,
            partial(count_findings, stored_policy, "users_after"),
            partial(
                _verify_replacements, stored_policy, outcomes.filter("outcome = 'kept'")
            ),
        )
        return finding_counts

    counts_before, counts_after, _ = run_concurrently(
        spark,
        lambda: checkpoint(count_findings(old_policy, "users_before")),
        deploy,
        lambda: _publish_releases(store, data_dir),
    )
    return store.write(
        RESULT_TABLE,
        counts_before.join(counts_after, ["finding", "object_name"], "full").fillna(0),
    )
