"""Role hierarchy analysis: cycles, equivalent roles and the impact of removing each edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access.catalog import ENTRY_KEYS, TARGET_KEYS
from reticent.access.policy import RoleHierarchy, Policy
from reticent.functions.sets import set_fingerprint
from reticent.operators.execution import checkpoint, run_concurrently, measure
from reticent.operators.graph import (
    find_reachable_and_bridges,
    strongly_connected_components,
)
from reticent.operators.joins import (
    fan_out_join,
    null_safe_join,
    join_through,
    union_by_name,
)


def find_cycles(hierarchy: RoleHierarchy) -> DataFrame:
    """Return each role in a cycle, with the smallest role name and the size of its component."""
    role_edges = hierarchy.edges.filter("kind = 'role'")
    components = strongly_connected_components(role_edges)
    component_stats = components.groupBy("component").agg(
        F.expr("min(node) AS cycle_name"), F.expr("count(1) AS cycle_size")
    )
    self_loops = role_edges.filter("src = dst")
    cyclic_roles = union_by_name(
        null_safe_join(
            components, component_stats.filter("cycle_size > 1"), ["component"]
        ),
        self_loops.selectExpr("src AS node", "src AS cycle_name", "1L AS cycle_size"),
    )
    return cyclic_roles.groupBy(F.expr("node AS role_name")).agg(
        F.expr("min(cycle_name) AS cycle_name"), F.expr("max(cycle_size) AS cycle_size")
    )


def roles_with_equal_access(policy: Policy) -> DataFrame:
    """Group roles with identical effective privileges, using a fingerprint of the privilege set."""
    profiles = checkpoint(
        policy.bundled_privileges(policy.roles)
        .groupBy(F.expr("principal AS role_name"))
        .agg(
            set_fingerprint(*TARGET_KEYS, "effect").alias("profile"),
            F.expr("sum(n_targets) AS n_targets"),
        )
    )
    groups = profiles.groupBy("profile").agg(
        F.expr("min(role_name) AS group_name"), F.expr("count(1) AS group_size")
    )
    return null_safe_join(
        profiles, groups.filter("group_size > 1"), ["profile"]
    ).selectExpr("role_name", "group_name", "group_size", "n_targets")


def _find_holders_and_critical_edges(policy: Policy) -> tuple[DataFrame, DataFrame]:
    """Return each user's `holder`s, and each role `edge` on every path from the user to a holder.

    The traversal starts only from roles that are directly assigned to a user.
    """
    edges = policy.hierarchy.edges
    direct_roles = edges.filter("kind = 'user'").selectExpr(
        "src AS principal", "dst AS start"
    )
    start_nodes = direct_roles.select("start").distinct()
    reachable, bridges = find_reachable_and_bridges(
        start_nodes, edges.filter("kind = 'role'")
    )
    path_counts = (
        fan_out_join(direct_roles, measure(reachable), ["start"])
        .groupBy("principal", "node")
        .count()
    )
    path_counts = checkpoint(path_counts)
    broken_paths = fan_out_join(bridges, measure(direct_roles), ["start"]).groupBy(
        "edge", "principal", "node"
    )
    critical_edges = broken_paths.count().join(
        path_counts, path_counts.columns, "left_semi"
    )
    holdings = union_by_name(
        path_counts, policy.users.selectExpr("principal", "principal AS node")
    )
    return (
        holdings.selectExpr("principal", "node AS holder"),
        checkpoint(critical_edges.selectExpr("edge", "principal", "node AS holder")),
    )


def edge_impact(policy: Policy) -> DataFrame:
    """For each role-to-role edge, count the privileges users would lose or gain without it.

    All removals are evaluated together. The applicable grants and denials are counted once per
    user and target; a removal only matters if it eliminates all the grants or all the denials.
    """
    (holdings, critical_edges), rules = run_concurrently(
        policy.catalog.sparkSession,
        lambda: _find_holders_and_critical_edges(policy),
        policy.measured_rules,
    )
    count_exprs = [
        F.expr("count_if(NOT is_deny) AS grants"),
        F.expr("count_if(is_deny) AS denials"),
    ]
    lost_rules = fan_out_join(critical_edges, rules, ["holder"])
    lost_counts = checkpoint(
        lost_rules.groupBy("edge", *ENTRY_KEYS, "n_targets").agg(*count_exprs)
    )
    affected_keys = lost_counts.select(*ENTRY_KEYS).distinct()
    current_counts = (
        join_through(affected_keys, measure(holdings), rules, "holder")
        .groupBy(*ENTRY_KEYS)
        .agg(*count_exprs)
    )
    outcomes = union_by_name(
        policy.hierarchy.edges.filter("kind = 'role'").selectExpr(
            "struct(src, dst) AS edge"
        ),
        critical_edges.selectExpr("edge", "holder = edge.dst AS is_cut_off"),
        lost_counts.alias("gone")
        .join(current_counts.alias("held"), ENTRY_KEYS)
        .selectExpr(
            "edge",
            "n_targets",
            "held.denials = 0 AND gone.grants = held.grants AS is_lost",
            "held.denials > 0 AND gone.denials = held.denials AND gone.grants < held.grants"
            " AS is_gained",
        ),
    )
    return outcomes.groupBy(
        F.expr("edge.src AS member_name"), F.expr("edge.dst AS role_name")
    ).agg(
        F.expr("count_if(is_cut_off) AS users_cut_off"),
        F.expr("sum(if(is_lost, n_targets, 0)) AS privileges_lost"),
        F.expr("sum(if(is_gained, n_targets, 0)) AS privileges_gained"),
    )
