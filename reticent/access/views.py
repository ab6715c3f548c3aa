"""Audits of data exposure through views.

A grant on a view is not checked against its underlying tables, so a view can expose a column
that is denied to the user. These audits follow the lineage declared in the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reticent.access.audit_log import AuditLog
from reticent.access.catalog import COLUMN_KEYS, resolve_columns, select_targets
from reticent.access.history import PolicyHistory
from reticent.access.policy import Policy
from reticent.access.requests import authorize_at_request_time
from reticent.functions.sets import to_sorted_string, set_fingerprint
from reticent.operators.execution import (
    SizedCheckpoint,
    checkpoint,
    checkpoint_as_table,
    run_concurrently,
    checkpoint_lookup_table,
    measure,
)
from reticent.operators.graph import shortest_paths
from reticent.operators.joins import (
    fan_out_join,
    null_safe_join,
    join_through,
    union_by_name,
)

VIEW_COLUMN_KEYS = ["view_name", "view_column"]
SOURCE_COLUMN_KEYS = ["source_object", "source_column"]
_VIEW_AS_COLUMN = ["view_name AS object_name", "view_column AS column_name"]
_SOURCE_AS_COLUMN = ["source_object AS object_name", "source_column AS column_name"]
_COLUMN_AS_VIEW = ["object_name AS view_name", "column_name AS view_column"]
_COLUMN_AS_SOURCE = ["object_name AS source_object", "column_name AS source_column"]
_LINK_KEYS = ["object_name", "shows_names", "link_attribute"]
_IS_DIRECT_EXPRS = {"is_direct": "head.is_direct AND tail.is_direct"}


def trace_lineage(catalog: DataFrame) -> DataFrame:
    """Pair each view column with all of its upstream columns, including through nested views.

    `depth` is the shortest path length. `is_direct` is true if any path leaves the value unchanged.
    """
    edges = (
        catalog.selectExpr(*COLUMN_KEYS, "inline(sources)")
        .filter("source_object IS NOT NULL AND source_column IS NOT NULL")
        .selectExpr(
            f"struct({', '.join(COLUMN_KEYS)}) AS src",
            f"struct({', '.join(_SOURCE_AS_COLUMN)}) AS dst",
            "kind <=> 'direct' AS is_direct",
        )
    )
    paths = shortest_paths(edges.distinct(), _IS_DIRECT_EXPRS)
    pairs = (
        paths.filter("src <> dst")
        .groupBy("src", "dst")
        .agg(F.expr("min(depth) AS depth"), F.expr("bool_or(is_direct) AS is_direct"))
        .select("src.*", "dst.*", "depth", "is_direct")
        .toDF(*VIEW_COLUMN_KEYS, *SOURCE_COLUMN_KEYS, "depth", "is_direct")
    )
    view_columns = catalog.filter("object_kind = 'view'").selectExpr(*_COLUMN_AS_VIEW)
    return checkpoint(pairs.join(view_columns, VIEW_COLUMN_KEYS, "left_semi"))


def _column_targets(*column_dfs: DataFrame) -> DataFrame:
    return select_targets(union_by_name(*column_dfs).distinct())


def _filter_denied_lineage(lineage: DataFrame, policy: Policy) -> SizedCheckpoint:
    """Filter `lineage` to source columns that are denied to at least one principal."""
    sources = policy.catalog.join(
        lineage.selectExpr(*_SOURCE_AS_COLUMN), COLUMN_KEYS, "left_semi"
    )
    denials = policy.rules(select_targets(sources)).filter("is_deny")
    denied_sources = denials.selectExpr(*_COLUMN_AS_SOURCE).distinct()
    return measure(
        null_safe_join(lineage, denied_sources, SOURCE_COLUMN_KEYS, "left_semi")
    )


def _allowed_view_columns(privileges: DataFrame) -> DataFrame:
    return privileges.filter("effect = 'ALLOW'").selectExpr(
        "principal", *_COLUMN_AS_VIEW
    )


def _match_bypasses(privileges: DataFrame, lineage: SizedCheckpoint) -> DataFrame:
    # Join from views to sources to limit fan-out: most view columns have few sources, while a
    # denied column may feed a large number of views.
    denied_sources = privileges.filter("effect = 'DENY'").selectExpr(
        "principal", *_COLUMN_AS_SOURCE
    )
    return (
        fan_out_join(_allowed_view_columns(privileges), lineage, VIEW_COLUMN_KEYS)
        .join(denied_sources, ["principal", *SOURCE_COLUMN_KEYS], "left_semi")
        .select("principal", *VIEW_COLUMN_KEYS, *SOURCE_COLUMN_KEYS, "is_direct")
    )


def find_bypasses(policy: Policy, lineage: DataFrame) -> DataFrame:
    """Pair each user's readable view columns with any of their sources denied to that user."""
    denied_lineage = _filter_denied_lineage(lineage, policy)
    targets = _column_targets(
        denied_lineage.rows.selectExpr(*_VIEW_AS_COLUMN),
        denied_lineage.rows.selectExpr(*_SOURCE_AS_COLUMN),
    )
    return _match_bypasses(
        checkpoint(policy.privileges(policy.users, targets)), denied_lineage
    )


def find_direct_bypasses(policy: Policy, view_filter: Column) -> DataFrame:
    """Find bypasses that expose a value unchanged, in views whose name matches `view_filter`."""
    lineage = policy.beside_roles(trace_lineage).filter("is_direct")
    with_object_name = lineage.withColumn("object_name", F.col("view_name"))
    return find_bypasses(
        policy, with_object_name.filter(view_filter).drop("object_name")
    )


def find_bypass_grants(findings: DataFrame, policy: Policy) -> DataFrame:
    """Return the view grants that enable the bypasses in `findings`, with `users_exposed` counts.

    Database-wide grants are excluded because revoking them would remove far more access.
    """
    exposed_columns = findings.selectExpr("principal", *_VIEW_AS_COLUMN).distinct()
    view_targets = select_targets(policy.catalog.filter("object_kind = 'view'"))
    grants = policy.rules(view_targets).filter("NOT is_deny AND entry_object <> '*'")
    holdings_and_grants = run_concurrently(
        findings.sparkSession,
        lambda: measure(policy.hierarchy.holdings()),
        lambda: measure(grants),
    )
    return (
        join_through(exposed_columns, *holdings_and_grants, "holder")
        .groupBy("holder", "entry_object", "entry_column")
        .agg(F.expr("count(DISTINCT principal)"))
        .toDF("principal", *COLUMN_KEYS, "users_exposed")
    )


def find_bypassing_reads(
    log: AuditLog, history: PolicyHistory, lineage: DataFrame
) -> DataFrame:
    """Find allowed requests that used a view to read a column denied at request time.

    Requests with denied sources are rare, so they are found first and only those are evaluated.
    """
    denials = history.only_denials()
    direct_lineage = lineage.filter("is_direct")
    source_columns = history.catalog.join(
        direct_lineage.selectExpr(*_SOURCE_AS_COLUMN), COLUMN_KEYS, "left_semi"
    )
    denied_targets = measure(denials.ever_covered(select_targets(source_columns)))
    direct_lineage = direct_lineage.join(
        denied_targets.lookup.selectExpr(*_COLUMN_AS_SOURCE),
        SOURCE_COLUMN_KEYS,
        "left_semi",
    )
    statement_sources = (
        resolve_columns(
            log.touches,
            direct_lineage.selectExpr(*_VIEW_AS_COLUMN, *SOURCE_COLUMN_KEYS),
        )
        .groupBy("statement", "privilege", *SOURCE_COLUMN_KEYS)
        .agg(F.expr("min(object_name) AS view_name"))
        .selectExpr("statement", "privilege", *_SOURCE_AS_COLUMN, "view_name")
    )
    source_reads = log.requests.join(
        checkpoint_lookup_table(statement_sources), "statement"
    )
    matched_entries = denials.entries_met(
        checkpoint_as_table(source_reads), denied_targets.rows
    )
    candidates = checkpoint(matched_entries.filter("is_deny").distinct())
    accesses = log.touches.join(
        candidates.select("statement").distinct(), "statement", "left_semi"
    )
    candidate_log = AuditLog(
        candidates.select(*log.requests.columns).distinct(), accesses
    )
    allowed_requests = authorize_at_request_time(candidate_log, history).filter(
        "decision = 'allowed'"
    )
    bypassing_reads = candidates.join(allowed_requests, "request_id", "left_semi")
    return bypassing_reads.selectExpr(
        "request_id", *_COLUMN_AS_SOURCE, "principal", "ts", "view_name"
    )


def reader_counts(policy: Policy, lineage: DataFrame, columns: DataFrame) -> DataFrame:
    """Count the direct readers, view-only readers, denied users and bypassing users per column."""
    columns = columns.selectExpr(*COLUMN_KEYS, *_COLUMN_AS_SOURCE)
    direct_lineage = lineage.filter("is_direct").join(
        columns, SOURCE_COLUMN_KEYS, "left_semi"
    )
    access_paths = union_by_name(
        columns.selectExpr("*", "true AS is_stored"),
        direct_lineage.selectExpr(
            *_VIEW_AS_COLUMN, *SOURCE_COLUMN_KEYS, "false AS is_stored"
        ),
    )
    privileges = policy.privileges(
        policy.users, _column_targets(access_paths.select(*COLUMN_KEYS))
    )
    readers = (
        fan_out_join(privileges, measure(access_paths), COLUMN_KEYS)
        .groupBy("principal", *SOURCE_COLUMN_KEYS)
        .agg(
            F.expr("bool_or(is_stored AND effect = 'ALLOW') AS is_allowed"),
            F.expr("bool_or(is_stored AND effect = 'DENY') AS is_denied"),
            F.expr("bool_or(NOT is_stored AND effect = 'ALLOW') AS has_view"),
        )
    )
    return (
        union_by_name(readers, columns.select(*SOURCE_COLUMN_KEYS))
        .groupBy(*map(F.expr, _SOURCE_AS_COLUMN))
        .agg(
            F.expr("count_if(is_allowed) AS direct_readers"),
            F.expr("count_if(is_denied) AS denied_users"),
            F.expr("count_if(has_view AND NOT is_allowed) AS view_only_readers"),
            F.expr("count_if(has_view AND is_denied) AS bypassing_users"),
        )
    )


def secure_replacements(policy: Policy, lineage: DataFrame) -> DataFrame:
    """List the readable columns to keep and drop for each role and leaking view."""
    privileges = checkpoint(
        policy.privileges(policy.roles, select_targets(policy.catalog))
    )
    join_keys = ["principal", *VIEW_COLUMN_KEYS]
    leaks = _match_bypasses(privileges, measure(lineage.filter("is_direct")))
    leaks = leaks.selectExpr(*join_keys, "true AS leaks").distinct()
    return (
        _allowed_view_columns(privileges)
        .join(leaks, join_keys, "left")
        .groupBy(F.expr("principal AS role_name"), "view_name")
        .agg(
            to_sorted_string("collect_list(if(leaks, NULL, view_column))").alias(
                "keep_columns"
            ),
            to_sorted_string("collect_list(if(leaks, view_column, NULL))").alias(
                "drop_columns"
            ),
            F.expr("bool_or(leaks) AS leaks"),
        )
        .filter("leaks")
        .drop("leaks")
    )


def _name_or_sensitive_view_columns(catalog: DataFrame) -> DataFrame:
    """Return the columns of views that expose either names or sensitive data, but not both."""
    columns = catalog.filter("object_kind = 'view'").selectExpr(
        *COLUMN_KEYS,
        "attribute_name AS link_attribute",
        "attribute_name <=> 'full_name' AS is_name",
        "is_sensitive <=> true AS is_secret",
    )
    views = columns.groupBy("object_name").agg(
        F.expr("bool_or(is_name) AS shows_names"),
        F.expr("bool_or(is_secret) AS shows_secrets"),
    )
    return null_safe_join(
        columns, views.filter("shows_names <> shows_secrets"), ["object_name"]
    )


def _join_name_and_sensitive_views(
    view_attributes: DataFrame, *extra_keys: str
) -> DataFrame:
    join_keys = ["link_attribute", *extra_keys]
    name_views = view_attributes.filter("shows_names").selectExpr(
        "object_name AS name_view", *join_keys
    )
    sensitive_views = view_attributes.filter("NOT shows_names").selectExpr(
        "object_name AS secret_view", *join_keys
    )
    return fan_out_join(name_views, measure(sensitive_views), join_keys)


def _readable_join_keys(policy: Policy, columns: DataFrame) -> DataFrame:
    """Return each user's readable attributes in views where they can read names or sensitive data."""
    allowed = policy.allowed(policy.users, select_targets(columns))
    readable = checkpoint(allowed.join(columns, COLUMN_KEYS))
    return (
        readable.filter("link_attribute IS NOT NULL")
        .join(
            readable.filter("is_name OR is_secret"),
            ["principal", "object_name"],
            "left_semi",
        )
        .select("principal", *_LINK_KEYS)
        .distinct()
    )


def find_users_with_linkable_views(policy: Policy) -> DataFrame:
    """Return each user, sensitive view and attribute on which the user can join it to names."""
    readable_keys = checkpoint(
        _readable_join_keys(
            policy, checkpoint(_name_or_sensitive_view_columns(policy.catalog))
        )
    )
    name_view_keys = (
        readable_keys.filter("shows_names")
        .select("principal", "link_attribute")
        .distinct()
    )
    return readable_keys.filter("NOT shows_names").join(
        name_view_keys, name_view_keys.columns
    )


def linkable_pairs(policy: Policy) -> DataFrame:
    """Count the users who can join each name view to each sensitive view, per shared attribute.

    Users who can read an attribute in the same set of views are grouped, so a pair of views
    readable by all staff is processed once rather than once per user.
    """
    columns = policy.beside_roles(
        lambda catalog: checkpoint(_name_or_sensitive_view_columns(catalog))
    )
    readable_keys = _readable_join_keys(policy, columns)
    user_groups = (
        readable_keys.groupBy("principal", "link_attribute")
        .agg(set_fingerprint("object_name").alias("views"))
        .groupBy("link_attribute", "views")
        .agg(F.expr("min(principal) AS principal"), F.expr("count(1) AS n_users"))
    )
    keys_with_counts = readable_keys.join(user_groups, ["principal", "link_attribute"])
    pairs = union_by_name(
        _join_name_and_sensitive_views(
            checkpoint(keys_with_counts), "principal", "n_users"
        ),
        _join_name_and_sensitive_views(columns.select(*_LINK_KEYS).distinct()),
    )
    return pairs.groupBy("name_view", "secret_view", "link_attribute").agg(
        F.expr("coalesce(sum(n_users), 0) AS n_users")
    )
