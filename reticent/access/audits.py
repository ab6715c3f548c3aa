"""Audit reports that explain a policy and identify unused or redundant entries."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access.catalog import (
    COLUMN_KEYS,
    ENTRY_KEYS,
    PATTERN_KEYS,
    TARGET_KEYS,
    as_rules,
    with_covering_entries,
    with_match_patterns,
)
from reticent.access.policy import EFFECT_EXPR, RoleHierarchy, Policy
from reticent.operators.execution import checkpoint, run_concurrently, measure
from reticent.operators.joins import (
    fan_out_join,
    null_safe_join,
    join_through,
    union_by_name,
)


def changed_privileges(policy: Policy, since: datetime) -> DataFrame:
    """Return the targets each principal gained or lost access to, comparing now with `since`."""
    previous_policy = policy.at(since)
    new_rules, _ = run_concurrently(
        policy.catalog.sparkSession,
        policy.held_rules,
        lambda: previous_policy.hierarchy.role_paths,
    )
    old_rules = previous_policy.held_rules(targets=policy.bundles.targets)
    combined_rules = union_by_name(
        old_rules.selectExpr(*ENTRY_KEYS, "is_deny AS denied_before"),
        new_rules.selectExpr(*ENTRY_KEYS, "is_deny AS denied_after"),
    )
    return policy.bundles.spell_out(
        combined_rules.groupBy(*ENTRY_KEYS)
        .agg(
            F.expr("bool_or(denied_before) <=> false AS had"),
            F.expr("bool_or(denied_after) <=> false AS has"),
            F.expr(
                "if(bool_or(denied_before OR denied_after), 'DENY', 'NONE') AS other_effect"
            ),
        )
        .filter("had <> has")
        .selectExpr(
            *ENTRY_KEYS, "if(has, 'gained', 'lost') AS change_kind", "other_effect"
        )
    )


def unexercised_privileges(policy: Policy, accesses: DataFrame) -> DataFrame:
    """Return each user's object-level privileges that none of their `accesses` use."""
    join_keys = ["principal", "privilege", "object_name"]
    allowed = policy.bundled_privileges(policy.users).filter("effect = 'ALLOW'")
    object_privileges = allowed.groupBy(*join_keys).agg(
        F.expr("sum(n_targets) AS allowed_targets")
    )
    return object_privileges.join(
        accesses.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def unused_grants(policy: Policy, grant_usage: DataFrame) -> DataFrame:
    """Return active grants that cover no target listed for their `holder` in `grant_usage`."""
    used_keys = (
        with_match_patterns(grant_usage)
        .select("holder", *PATTERN_KEYS)
        .distinct()
        .toDF(*ENTRY_KEYS)
    )
    return policy.entries.filter("op = 'GRANT'").join(
        checkpoint(used_keys), ENTRY_KEYS, "left_anti"
    )


def revocation_impact(before: Policy, after: Policy, revoked: DataFrame) -> DataFrame:
    """For each `revoked` grant, count the users who held it and those who lose a target it covered.

    A target is lost only if the user has no remaining entry on it: another grant would preserve
    access, and a denial means the user never had access.
    """
    targets = checkpoint(before.bundles.targets.select(*TARGET_KEYS))
    holdings, revoked_rules, remaining_rules = run_concurrently(
        revoked.sparkSession,
        lambda: checkpoint(before.hierarchy.holdings(before.users).drop("depth")),
        lambda: measure(with_covering_entries(targets, revoked)),
        lambda: after.measured_rules(targets),
    )
    affected, retained = (
        fan_out_join(holdings, rules, ["holder"])
        for rules in (revoked_rules, remaining_rules)
    )
    lost_access = affected.join(retained.select(*ENTRY_KEYS), ENTRY_KEYS, "left_anti")
    users_losing = (
        lost_access.select("principal", "holder", *PATTERN_KEYS)
        .distinct()
        .toDF("member", *ENTRY_KEYS)
    )
    loss_counts = users_losing.groupBy(*ENTRY_KEYS).count()
    users_per_holder = holdings.groupBy("holder").count()
    return (
        revoked.join(
            users_per_holder.toDF("principal", "users_holding"), "principal", "left"
        )
        .join(
            loss_counts.withColumnRenamed("count", "users_losing"), ENTRY_KEYS, "left"
        )
        .select(*ENTRY_KEYS, "users_holding", "users_losing")
        .fillna(0)
    )


def resolve_deciding_holders(held_rules: DataFrame) -> DataFrame:
    """Return each effect with the nearest holder (`origin`, `depth`) whose entry determines it."""
    holders = held_rules.groupBy(*ENTRY_KEYS, "holder", "depth").agg(
        F.expr("bool_or(is_deny) AS is_deny")
    )
    # Denials sort first. If there are none, every holder contributes a grant.
    decisions = holders.groupBy(*ENTRY_KEYS).agg(
        F.expr(EFFECT_EXPR),
        F.expr("min(struct(NOT is_deny, depth, holder)) AS nearest"),
        F.expr("coalesce(nullif(count_if(is_deny), 0), count(1)) AS n_origins"),
    )
    return decisions.selectExpr(
        *ENTRY_KEYS, "effect", "nearest.holder AS origin", "nearest.depth", "n_origins"
    )


def overridden_grants(policy: Policy) -> DataFrame:
    """Count users and targets in conflict per grant holder, denial holder, privilege and object.

    The join starts from each user's denials, which avoids pairing up the many holders that have
    entries on a popular column.
    """
    holdings, rules = policy.holdings_and_rules(policy.users)
    holdings, grants, denials = run_concurrently(
        holdings.sparkSession,
        partial(measure, holdings.drop("depth")),
        partial(
            measure, rules.rows.filter("NOT is_deny").select("holder", *TARGET_KEYS)
        ),
        partial(measure, rules.rows.filter("is_deny").drop("is_deny")),
    )
    user_denials = fan_out_join(holdings.rows, denials, ["holder"])
    user_denials = user_denials.withColumnRenamed("holder", "denied_to")
    conflicts = join_through(user_denials, holdings, grants, "holder")
    conflicts = checkpoint(conflicts.withColumnRenamed("holder", "granted_to"))
    group_keys = ["granted_to", "denied_to", "privilege", "object_name"]
    user_counts = conflicts.groupBy(*group_keys).agg(
        F.expr("count(DISTINCT principal) AS n_users")
    )
    bundles = conflicts.drop("principal").distinct()
    return user_counts.join(
        bundles.groupBy(*group_keys).agg(F.expr("sum(n_targets) AS n_targets")),
        group_keys,
    )


def repeated_grants(entries: DataFrame, hierarchy: RoleHierarchy) -> DataFrame:
    """Return redundant grants, whose principal also holds an equivalent or broader grant."""
    holdings, grants = run_concurrently(
        entries.sparkSession,
        lambda: measure(hierarchy.holdings()),
        lambda: measure(as_rules(entries.filter("op = 'GRANT'"))),
    )
    direct_grants = grants.rows.select("holder", *PATTERN_KEYS).toDF(*ENTRY_KEYS)
    return (
        join_through(with_match_patterns(direct_grants), holdings, grants, "holder")
        .filter(
            "holder <> principal OR entry_object <> object_name OR entry_column <> column_name"
        )
        .groupBy(*ENTRY_KEYS)
        .agg(F.expr("count(1) AS n_covering"), F.expr("min(holder) AS covered_by"))
    )


def dangling_entries(
    entries: DataFrame, principals: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return entries with an unknown principal, object or column, and the first `problem` found."""
    known_principals = principals.selectExpr("principal", "true AS has_principal")
    known_objects = catalog.selectExpr("object_name", "true AS has_object").distinct()
    known_columns = catalog.selectExpr(
        "explode(array(object_name, '*')) AS object_name",
        "column_name",
        "true AS has_column",
    ).distinct()
    joined = null_safe_join(entries, known_principals, ["principal"], "left")
    joined = null_safe_join(joined, known_objects, ["object_name"], "left")
    joined = null_safe_join(joined, known_columns, COLUMN_KEYS, "left")
    problem = """CASE WHEN has_principal IS NULL THEN 'unknown_principal'
                      WHEN has_object IS NULL AND object_name <> '*' THEN 'unknown_object'
                      WHEN has_column IS NULL AND column_name <> '*' THEN 'unknown_column' END"""
    return joined.selectExpr(*ENTRY_KEYS, "op", f"{problem} AS problem").filter(
        "problem IS NOT NULL"
    )
