"""Role mining based on observed usage rather than existing grants.

Targets that belong in the same role have similar user counts, so they are first bucketed into
frequency tiers, which are mined in parallel. In each iteration, a user's seed is the most widely
used target in the tier that they need and no role covers yet. Users with the same seed are the
candidates for a new role, which gets every target that enough of them need and all of them are
currently allowed. Each user is in one group per tier and iteration, which avoids pairwise
comparisons. Mining stops when no eligible seeds remain.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access.catalog import ENTRY_KEYS, TARGET_KEYS
from reticent.operators.execution import (
    SizedCheckpoint,
    checkpoint,
    checkpoint_lookup_table,
    measure,
    checkpoint_with_stats,
)
from reticent.operators.joins import null_safe_join, union_by_name
from reticent.operators.ordering import with_row_number

MIN_USERS = 5
MIN_SHARE = 0.5

# Minimum fraction of a role's permissions that a candidate must need to become a member.
_MIN_FIT = 1 / 3
# User counts within a tier differ by at most this factor.
_TIER_RATIO = 8


def frequent_targets(used: DataFrame, min_users: int) -> DataFrame:
    """Return targets with at least `min_users` users, and their `count`. `used` must be distinct."""
    return used.groupBy(*TARGET_KEYS).count().filter(f"count >= {min_users}")


def _ranked_targets(privileges: DataFrame, min_users: int) -> DataFrame:
    """Return the frequent targets with their `tier` and `rank` by user count."""
    target_counts = frequent_targets(privileges.filter("is_needed"), min_users)
    ranked = with_row_number(
        checkpoint(target_counts), [], [F.desc("count"), *TARGET_KEYS], "rank"
    )
    return ranked.selectExpr(
        *TARGET_KEYS, "rank", f"floor(log({_TIER_RATIO}, count)) AS tier"
    )


def _with_open_needs(privileges: DataFrame, min_users: int) -> SizedCheckpoint:
    """Add and count `is_open`, which flags needed privileges that enough users share to seed a role."""
    frequent_ranks = (
        privileges.filter("is_needed")
        .groupBy("rank")
        .count()
        .filter(f"count >= {min_users}")
    )
    with_counts = privileges.join(
        checkpoint_lookup_table(frequent_ranks), "rank", "left"
    )
    is_open = "is_needed AND count IS NOT NULL AS is_open"
    return measure(with_counts.selectExpr(*privileges.columns, is_open), "is_open")


def _with_seed(privileges: DataFrame) -> DataFrame:
    """Add `seed`, the minimum open rank per principal and tier, where one exists."""
    open_groups = privileges.filter("is_open").groupBy("principal", "tier")
    return null_safe_join(
        privileges, open_groups.agg(F.expr("min(rank) AS seed")), ["principal", "tier"]
    )


def _select_role_permissions(
    candidates: DataFrame, min_users: int, min_share: float
) -> DataFrame:
    """Select the targets, identified by `rank`, to include in the role for each `seed`."""
    support_counts = candidates.groupBy("seed", "rank").agg(
        F.expr("count(1) AS n_allowed"), F.expr("count_if(is_needed) AS n_needing")
    )
    eligible_seeds = support_counts.filter(f"rank = seed AND n_needing >= {min_users}")
    return (
        support_counts.join(
            eligible_seeds.selectExpr("seed", "n_allowed AS n_candidates"), "seed"
        )
        .filter(f"n_allowed = n_candidates AND n_needing >= {min_share} * n_candidates")
        .select("seed", "rank")
    )


def mine_roles(
    used: DataFrame,
    allowed: DataFrame,
    min_users: int = MIN_USERS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Propose a policy that grants each principal all `used` targets and none outside `allowed`.

    `entry_kind` is the row type: a role 'member', a role 'permission' or a 'direct' grant for a
    target used too rarely to justify a role. A role requires at least `min_users` candidates, and
    each of its permissions must be needed by at least a `min_share` fraction of them.
    """
    tagged = union_by_name(
        allowed.selectExpr(*ENTRY_KEYS, "1 AS has"),
        used.selectExpr(*ENTRY_KEYS, "1 AS uses"),
    )
    merged = tagged.groupBy(*ENTRY_KEYS).agg(
        F.expr("count(has) > 0 AS is_allowed"), F.expr("count(uses) > 0 AS is_needed")
    )
    usage = measure(merged.filter("is_allowed"), "is_needed")
    targets = checkpoint_lookup_table(_ranked_targets(usage.rows, min_users))
    ranked = usage.rows.join(targets, TARGET_KEYS).select(
        "principal", "rank", "tier", "is_needed"
    )
    privileges = checkpoint_with_stats(ranked.selectExpr("*", "is_needed AS is_open"))
    grant_batches = []
    for step in count(1):
        candidates = checkpoint(_with_seed(privileges))
        permissions = checkpoint_lookup_table(
            _select_role_permissions(candidates, min_users, min_share)
        )
        candidate_grants = candidates.join(permissions, ["seed", "rank"])
        fit_scores = candidate_grants.groupBy("principal", "seed").agg(
            F.expr("avg(int(is_needed)) AS fit")
        )
        members = fit_scores.filter(F.col("fit") >= _MIN_FIT)
        assigned = measure(
            null_safe_join(candidate_grants, members, ["principal", "seed"]),
            "is_needed",
        )
        grant_batches.append(
            assigned.rows.selectExpr("principal", "rank", "seed", f"{step} AS step")
        )
        # Drop the current seeds so that those that produced no role are not retried.
        unassigned = candidates.filter("rank <> seed").drop("seed", "is_open")
        # Each iteration raises the size estimate to the fourth power, so reset it every time.
        unassigned = checkpoint_with_stats(
            unassigned.join(assigned.rows, ["principal", "rank"], "left_anti")
        )
        remaining = _with_open_needs(unassigned, min_users)
        if not remaining.count:
            break
        privileges = remaining.rows
    return _build_proposal(
        union_by_name(*grant_batches), targets, usage.rows.filter("is_needed")
    )


def _build_proposal(
    role_grants: DataFrame, targets: DataFrame, used: DataFrame
) -> DataFrame:
    role_keys = ["step", "seed"]
    numbered_roles = with_row_number(
        checkpoint(role_grants.select(*role_keys).distinct()), [], role_keys
    )
    role_names = checkpoint_lookup_table(
        numbered_roles.selectExpr(*role_keys, "'role_' || position AS role_name")
    )
    members = (
        role_grants.select(*role_keys, "principal")
        .distinct()
        .join(role_names, role_keys)
    )
    permissions = (
        role_grants.select(*role_keys, "rank")
        .distinct()
        .join(role_names, role_keys)
        .join(targets, "rank")
    )
    direct_grants = used.join(
        role_grants.join(targets, "rank"), ENTRY_KEYS, "left_anti"
    )
    return union_by_name(
        members.selectExpr("'member' AS entry_kind", "role_name", "principal"),
        permissions.selectExpr("'permission' AS entry_kind", "role_name", *TARGET_KEYS),
        direct_grants.selectExpr("'direct' AS entry_kind", *ENTRY_KEYS),
    )


def proposal_summary(proposal: DataFrame, allowed: DataFrame) -> DataFrame:
    """Return one row with the proposal's size and the current and proposed privilege counts.

    Each row of `allowed` represents one privilege, or `n_targets` privileges if that column exists.
    """
    weight_expr = "n_targets" if "n_targets" in allowed.columns else "1L"
    members = proposal.filter("entry_kind = 'member'").select("role_name", "principal")
    permissions = proposal.filter("entry_kind = 'permission'").select(
        "role_name", *TARGET_KEYS
    )
    entries = union_by_name(
        proposal.select("entry_kind", "role_name"),
        members.join(permissions, "role_name").selectExpr("'inherited' AS entry_kind"),
        allowed.selectExpr("'current' AS entry_kind", f"{weight_expr} AS n_current"),
    )
    return entries.selectExpr(
        "count(DISTINCT role_name) AS roles",
        "count_if(entry_kind = 'member') AS memberships",
        "count_if(entry_kind = 'permission') AS role_permissions",
        "count_if(entry_kind = 'direct') AS direct_grants",
        "coalesce(sum(n_current), 0) AS privileges_now",
        "count_if(entry_kind IN ('inherited', 'direct')) AS privileges_proposed",
    )
