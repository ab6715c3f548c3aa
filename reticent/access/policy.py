"""Compute effective privileges from a policy snapshot."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.access.bundles import ColumnBundles
from reticent.access.catalog import ENTRY_KEYS, with_covering_entries
from reticent.access.logs import active_edges, active_entries
from reticent.operators.execution import (
    SizedCheckpoint,
    checkpoint,
    run_concurrently,
    measure,
)
from reticent.operators.graph import shortest_paths
from reticent.operators.joins import fan_out_join, union_by_name
from reticent.sources.schemas import POLICY_TABLES
from reticent.sources.tables import read_tables

EFFECT_EXPR = "if(bool_or(is_deny), 'DENY', 'ALLOW') AS effect"

T = TypeVar("T")


@dataclass(frozen=True)
class RoleHierarchy:
    """The role membership graph after applying all events in `membership_log`."""

    principals: DataFrame
    membership_log: DataFrame

    @cached_property
    def edges(self) -> DataFrame:
        """Active memberships as edges from member `src` to role `dst`, with the member's `kind`."""
        edges = active_edges(self.membership_log, self.principals)
        return checkpoint(
            edges.selectExpr(
                "member_name AS src", "role_name AS dst", "member_kind AS kind"
            )
        )

    @cached_property
    def role_paths(self) -> SizedCheckpoint:
        """The shortest paths between roles.

        Users are numerous and cannot have members, so they are excluded from the traversal.
        """
        return measure(shortest_paths(self.edges.filter("kind = 'role'")))

    def holdings(self, principals: DataFrame | None = None) -> DataFrame:
        """Map each `principal` to each `holder` of its entries: its roles, and itself at `depth` 0.

        Pass a subset of `self.principals` as `principals` to restrict the result.
        """
        direct = self.edges.selectExpr(
            "src AS principal", "dst AS holder", "1 AS depth"
        )
        if principals is None:
            principals = self.principals
        else:
            direct = direct.join(
                principals.select("principal"), "principal", "left_semi"
            )
        first_hops = direct.selectExpr("principal", "holder AS src")
        inherited = fan_out_join(first_hops, self.role_paths, ["src"])
        paths = union_by_name(
            principals.selectExpr("principal", "principal AS holder", "0 AS depth"),
            direct,
            inherited.selectExpr("principal", "dst AS holder", "depth + 1 AS depth"),
        )
        return paths.groupBy("principal", "holder").agg(F.expr("min(depth) AS depth"))


@dataclass(frozen=True)
class Policy:
    """A role hierarchy, a catalog and the entries active after all events in `policy_log`."""

    hierarchy: RoleHierarchy
    policy_log: DataFrame
    catalog: DataFrame

    @classmethod
    def of(
        cls,
        principals: DataFrame,
        membership_log: DataFrame,
        policy_log: DataFrame,
        catalog: DataFrame,
    ) -> Policy:
        return cls(RoleHierarchy(principals, membership_log), policy_log, catalog)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Policy:
        return cls.of(*read_tables(spark, data_dir, *POLICY_TABLES))

    def with_policy_log(self, log: DataFrame) -> Policy:
        """Return a copy with a different policy log, reusing the transitive closure of roles."""
        return replace(self, policy_log=log)

    def with_membership_log(self, log: DataFrame) -> Policy:
        return replace(self, hierarchy=replace(self.hierarchy, membership_log=log))

    def at(self, as_of: datetime) -> Policy:
        """Return the policy snapshot at `as_of`, including events with that exact timestamp."""
        time_filter = F.col("ts") <= as_of
        snapshot = self.with_membership_log(
            self.hierarchy.membership_log.filter(time_filter)
        )
        return snapshot.with_policy_log(self.policy_log.filter(time_filter))

    @property
    def users(self) -> DataFrame:
        return self.hierarchy.principals.filter("kind = 'user'")

    @property
    def roles(self) -> DataFrame:
        return self.hierarchy.principals.filter("kind = 'role'")

    @property
    def entries(self) -> DataFrame:
        return active_entries(self.policy_log)

    @cached_property
    def bundles(self) -> ColumnBundles:
        """Column bundles built from the full log, so they are also valid for earlier snapshots."""
        return ColumnBundles(self.catalog, self.policy_log)

    def rules(self, targets: DataFrame) -> DataFrame:
        """Return one row per target and covering entry."""
        return with_covering_entries(targets, self.entries)

    def measured_rules(self, targets: DataFrame | None = None) -> SizedCheckpoint:
        """Return a sized checkpoint of the `rules` per `holder`. `targets` defaults to all bundles.

        Wildcards are expanded once per entry, before a role's entries fan out to its members.
        """
        selected_targets = self.bundles.targets if targets is None else targets
        return measure(
            self.rules(selected_targets).select(
                "holder", *selected_targets.columns, "is_deny"
            )
        )

    def holdings_and_rules(
        self, principals: DataFrame | None = None, targets: DataFrame | None = None
    ) -> tuple[DataFrame, SizedCheckpoint]:
        """Concurrently compute holdings and rules, the two inputs to every access check."""
        holdings, rules = run_concurrently(
            self.catalog.sparkSession,
            lambda: self.hierarchy.holdings(principals),
            lambda: self.measured_rules(targets),
        )
        return holdings, rules

    def held_rules(
        self, principals: DataFrame | None = None, targets: DataFrame | None = None
    ) -> DataFrame:
        """Join holdings to rules, pairing each principal with its direct and inherited rules."""
        return fan_out_join(*self.holdings_and_rules(principals, targets), ["holder"])

    def bundled_privileges(self, principals: DataFrame | None = None) -> DataFrame:
        """Return the `effect` per principal and bundle, with the bundle size in `n_targets`."""
        return (
            self.held_rules(principals)
            .groupBy(*ENTRY_KEYS, "n_targets")
            .agg(F.expr(EFFECT_EXPR))
        )

    def privileges(
        self, principals: DataFrame | None = None, targets: DataFrame | None = None
    ) -> DataFrame:
        """Return the `effect` (ALLOW or DENY) per principal and target. No row means no access.

        The full result has a row for every principal and every column it can access. Pass
        `principals` and `targets` to compute only the subset that is needed.
        """
        if targets is None:
            return self.bundles.spell_out(self.bundled_privileges(principals))
        return (
            self.held_rules(principals, targets)
            .groupBy(*ENTRY_KEYS)
            .agg(F.expr(EFFECT_EXPR))
        )

    def allowed(
        self, principals: DataFrame | None = None, targets: DataFrame | None = None
    ) -> DataFrame:
        """Return the `privileges` whose effect is ALLOW."""
        return (
            self.privileges(principals, targets)
            .filter("effect = 'ALLOW'")
            .drop("effect")
        )

    def beside_roles(self, catalog_fn: Callable[[DataFrame], T]) -> T:
        """Run `catalog_fn` on the catalog concurrently with the independent role closure."""
        result, _ = run_concurrently(
            self.catalog.sparkSession,
            lambda: catalog_fn(self.catalog),
            lambda: self.hierarchy.role_paths,
        )
        return result
