"""Access reports over the permission logs, the catalog and the audit log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reticent.access import audits, labels, roles, views
from reticent.access.audit_log import REQUEST_COLUMNS, AuditLog
from reticent.access.catalog import COLUMN_KEYS, select_targets
from reticent.access.governed import select_readable_columns
from reticent.access.history import PolicyHistory, edge_periods
from reticent.access.logs import EDGE_KEYS, active_edges, active_entries
from reticent.access.policy import RoleHierarchy, Policy
from reticent.access.requests import (
    Authorizer,
    authorize_at_request_time,
    authorize_writes,
)
from reticent.database import load_tables_and_views
from reticent.operators.execution import checkpoint, run_concurrently
from reticent.operators.joins import union_by_name
from reticent.operators.periods import PERIOD_COLUMNS
from reticent.personnel.changes import VALUE_COLUMNS, merge_changes
from reticent.sources.store import Store
from reticent.sources.tables import read_table, read_tables

LAST_REVIEW = datetime(2025, 4, 1, tzinfo=timezone.utc)


def _read_hierarchy(spark: SparkSession, data_dir: str) -> RoleHierarchy:
    return RoleHierarchy(
        *read_tables(spark, data_dir, "db_principals", "membership_log")
    )


def policy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the active entries from the log of grants, denials, revokes and dropped objects."""
    return active_entries(read_table(spark, data_dir, "policy_log"))


def membership_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the active memberships between declared principals from the membership log."""
    return active_edges(
        *read_tables(spark, data_dir, "membership_log", "db_principals")
    )


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods during which each member belonged directly to each role."""
    periods = edge_periods(
        *read_tables(spark, data_dir, "membership_log", "db_principals")
    )
    return periods.select(*EDGE_KEYS, *PERIOD_COLUMNS)


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every role that each principal inherits, with the shortest path depth."""
    inherited = _read_hierarchy(spark, data_dir).holdings().filter("depth > 0")
    return inherited.toDF(*EDGE_KEYS, "depth")


def role_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the roles that inherit from themselves, grouped by cycle."""
    return roles.find_cycles(_read_hierarchy(spark, data_dir))


def role_edge_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each role-to-role edge, count the privileges users would lose or gain without it."""
    return roles.edge_impact(Policy.read(spark, data_dir))


def equivalent_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the roles that give exactly the same access and could be merged."""
    return roles.roles_with_equal_access(Policy.read(spark, data_dir))


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the allowed and denied privileges of each user and role, including inherited ones."""
    return Policy.read(spark, data_dir).privileges()


def privilege_diff(
    spark: SparkSession, data_dir: str, since: datetime = LAST_REVIEW
) -> DataFrame:
    """List the privileges that each principal has gained or lost `since` an earlier review."""
    return audits.changed_privileges(Policy.read(spark, data_dir), since)


def unused_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the object privileges that a user holds but has never used."""
    policy = Policy.read(spark, data_dir)
    authorizer, log = run_concurrently(
        spark,
        lambda: Authorizer(policy),
        lambda: AuditLog.read(spark, data_dir, ["principal"]),
    )
    return audits.unexercised_privileges(policy, authorizer.exercised(log))


def privilege_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest principal whose entry determines a user's access to a sensitive column."""
    policy = Policy.read(spark, data_dir)
    sensitive_targets = select_targets(policy.catalog.filter("is_sensitive"))
    return audits.resolve_deciding_holders(
        policy.held_rules(policy.users, sensitive_targets)
    ).drop("privilege")


def grant_deny_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which grants are overridden by which denials, and for how many users."""
    return audits.overridden_grants(Policy.read(spark, data_dir))


def redundant_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grants whose principal already holds an equal or broader grant."""
    return audits.repeated_grants(
        policy_state(spark, data_dir), _read_hierarchy(spark, data_dir)
    )


def dangling_policy_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active entries that reference a nonexistent principal, object or column."""
    log, *reference_tables = read_tables(
        spark, data_dir, "policy_log", "db_principals", "object_columns"
    )
    return audits.dangling_entries(active_entries(log), *reference_tables)


def sensitive_access_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the periods during which each user could read each sensitive column."""
    policy = Policy.read(spark, data_dir)
    sensitive_targets = select_targets(policy.catalog.filter("is_sensitive"))
    periods = PolicyHistory(policy).allowed_periods(policy.users, sensitive_targets)
    return periods.select("principal", *COLUMN_KEYS, *PERIOD_COLUMNS)


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each logged request as `denied`, `no_grant` or `allowed` under the current policy."""
    authorizer, log = run_concurrently(
        spark,
        lambda: Authorizer(Policy.read(spark, data_dir)),
        lambda: AuditLog.read(spark, data_dir, ["request_id", "principal"]),
    )
    return authorizer.decide(log).select(
        "request_id", "principal", "decision", "denied_targets"
    )


def authorize_requests_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged request against the grants and memberships active at request time."""
    log, history = run_concurrently(
        spark,
        lambda: AuditLog.read_with_repeats(spark, data_dir),
        lambda: PolicyHistory(Policy.read(spark, data_dir)),
    )
    return authorize_at_request_time(log, history).select(*REQUEST_COLUMNS, "decision")


def governed_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    principal: str = "front_desk",
    strict: bool = False,
) -> DataFrame:
    """Write an extract of the employee table with only the columns that `principal` may read.

    Unauthorized columns are omitted from the stored `extract` and are null in the result. If no
    column is readable, there is no extract and the result is empty. `strict` rejects the whole
    request instead, before anything is written.
    """
    store = Store(spark, out_dir)
    requested_df = read_table(spark, data_dir, "employees").select(
        "emp_id", *VALUE_COLUMNS
    )
    readable_dfs = select_readable_columns(
        {"employees": requested_df}, principal, Policy.read(spark, data_dir), strict
    )
    if not readable_dfs:
        store.withdraw("extract")
        return requested_df.limit(0)
    return union_by_name(
        requested_df.limit(0), store.write("extract", readable_dfs["employees"])
    )


def governed_view_read(
    spark: SparkSession,
    data_dir: str,
    principal: str = "front_desk",
    view: str = "v_staff_names",
) -> DataFrame:
    """Read a view as `principal`, returning null for unauthorized columns.

    Only grants on the view are checked, so it can expose source columns denied to the principal.
    """
    relations = load_tables_and_views(spark, data_dir)
    if view not in relations:
        raise LookupError(
            f"{view} has no definition here; choose one of {', '.join(relations)}"
        )
    requested_df = relations[view]
    readable_dfs = select_readable_columns(
        {view: requested_df}, principal, Policy.read(spark, data_dir)
    )
    return union_by_name(requested_df.limit(0), *readable_dfs.values())


def governed_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Accept or reject each attempted write based on its principal's privileges at write time.

    Writes `employees` with only the accepted changes merged in, and writes the other changes
    with their decision to `rejected_changes`.
    """
    store = Store(spark, out_dir)
    employees, changes = read_tables(spark, data_dir, "employees", "employee_changes")
    history = PolicyHistory(Policy.read(spark, data_dir))
    decisions = checkpoint(authorize_writes(changes, "employees", history))
    accepted_changes = decisions.filter("decision = 'accepted'")
    run_concurrently(
        spark,
        lambda: store.write("employees", merge_changes(employees, accepted_changes)),
        lambda: store.write(
            "rejected_changes", decisions.filter("decision <> 'accepted'")
        ),
    )
    return decisions.select("change_id", "principal", "op", "decision")


def view_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each view column through nested views to all of its upstream columns."""
    return views.trace_lineage(read_table(spark, data_dir, "object_columns"))


def view_bypass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who can read a denied column through a view."""
    policy = Policy.read(spark, data_dir)
    return views.find_bypasses(policy, policy.beside_roles(views.trace_lineage))


def view_bypass_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the logged requests that read a denied column through a view."""
    policy = Policy.read(spark, data_dir)
    log, history, lineage = run_concurrently(
        spark,
        lambda: AuditLog.read_with_repeats(spark, data_dir),
        lambda: PolicyHistory(policy),
        lambda: views.trace_lineage(policy.catalog),
    )
    return views.find_bypassing_reads(log, history, lineage)


def sensitive_column_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count who can read each sensitive table column directly, via views or despite a denial."""
    policy = Policy.read(spark, data_dir)
    sensitive_columns = policy.catalog.filter("is_sensitive AND object_kind <> 'view'")
    return views.reader_counts(
        policy, policy.beside_roles(views.trace_lineage), sensitive_columns
    )


def secure_view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns to keep and drop, per role, in each view that leaks denied columns."""
    policy = Policy.read(spark, data_dir)
    return views.secure_replacements(policy, policy.beside_roles(views.trace_lineage))


def linkable_view_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find view pairs that link names to sensitive data, and count the users who can join them."""
    return views.linkable_pairs(Policy.read(spark, data_dir))


def label_filter(
    spark: SparkSession, data_dir: str, reader: str = "svc_reporting"
) -> DataFrame:
    """Return the employee rows whose security label is dominated by the reader's clearance."""
    employees, principals = read_tables(spark, data_dir, "employees", "db_principals")
    visible = labels.visible_rows(employees, principals, reader)
    return visible.select("emp_id", *VALUE_COLUMNS, "label_level")


def label_visibility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employee rows each user can see under security labels, and hidden rows by reason."""
    employees, principals = read_tables(spark, data_dir, "employees", "db_principals")
    return labels.visibility_counts(employees, principals.filter("kind = 'user'"))
