"""Incremental processing of the policy and membership logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access.catalog import (
    COLUMN_KEYS,
    ENTRY_KEYS,
    select_targets,
    with_covering_entries,
)
from reticent.access.logs import (
    IS_DROP_OBJECT_OP,
    EDGE_KEYS,
    LOG_ORDER,
    IS_EDGE_OP,
    IS_ENTRY_OP,
    filter_valid_edges,
    active_entries,
)
from reticent.access.policy import EFFECT_EXPR
from reticent.operators.execution import checkpoint, run_concurrently, measure
from reticent.operators.graph import shortest_paths
from reticent.operators.joins import fan_out_join, union_by_name
from reticent.operators.ordering import last_row_per_group
from reticent.sources.store import Store
from reticent.streaming.live import LiveTable

_STATE_KEYS = [*ENTRY_KEYS, *EDGE_KEYS]
_INHERITED_ROLES_TABLE = "inherited_roles"


def compact_logs(
    policy_log: DataFrame, membership_log: DataFrame | None = None
) -> DataFrame:
    """Return the latest row for each entry, dropped object and membership.

    The compacted rows produce the same state as the full logs. Revokes and drops are retained as
    tombstones, so a late-arriving grant cannot override a newer revoke.
    """
    events = policy_log.filter(f"{IS_ENTRY_OP} OR {IS_DROP_OBJECT_OP}").selectExpr(
        *LOG_ORDER,
        "op",
        *(
            c if c == "object_name" else f"if({IS_DROP_OBJECT_OP}, NULL, {c}) AS {c}"
            for c in ENTRY_KEYS
        ),
        *(f"string(NULL) AS {column}" for column in EDGE_KEYS),
    )
    if membership_log is not None:
        events = union_by_name(events, membership_log.filter(IS_EDGE_OP))
    return last_row_per_group(events, _STATE_KEYS, LOG_ORDER)


class PolicyEntryUpdater:
    """Maintains the `entries` table of active grants and denials, partitioned by `filed_by`.

    The compacted log is partitioned by object, so a drop can look up the entries it invalidates.
    """

    def __init__(self, store: Store, filed_by: str = "object_name"):
        self._deciding = LiveTable(store, "deciding_rows", ENTRY_KEYS, ["object_name"])
        self.table = LiveTable(store, "entries", ENTRY_KEYS, [filed_by])

    def __call__(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Apply one micro-batch and return the entries it may have changed."""
        events = batch_df
        if version > 1:
            objects = batch_df.select("object_name").distinct()
            previous = self._deciding.matching(objects, version - 1)
            dropped = previous.join(
                batch_df.filter(IS_DROP_OBJECT_OP), "object_name", "left_semi"
            )
            events = union_by_name(
                batch_df, dropped, previous.filter(IS_DROP_OBJECT_OP)
            )
        affected_entries = events.filter(IS_ENTRY_OP)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._deciding.replace(version, batch_df, batch_df),
            lambda: self.table.replace(
                version, affected_entries, active_entries(events)
            ),
        )
        return affected_entries


class _MembershipUpdater:
    """Maintains active memberships, partitioned both by user and by role, and inherited roles."""

    def __init__(self, store: Store, principals: DataFrame):
        self._principals = principals
        self._nesting = LiveTable(store, "nested_roles", EDGE_KEYS)
        self._roles_of = LiveTable(store, "roles_of_users", EDGE_KEYS, ["member_name"])
        self._users_of = LiveTable(store, "users_of_roles", EDGE_KEYS, ["role_name"])
        self._store = store

    def __call__(self, batch_df: DataFrame, version: int) -> None:
        valid_edges = measure(
            filter_valid_edges(batch_df, self._principals), "member_kind = 'role'"
        )

        def update_edges(table: LiveTable, member_kind: str) -> None:
            edges = valid_edges.rows.filter(f"member_kind = '{member_kind}'")
            table.replace(version, edges, edges.filter("op = 'ADD'").select(*EDGE_KEYS))

        tables = {self._nesting: "role", self._roles_of: "user", self._users_of: "user"}
        run_concurrently(
            self._store.spark,
            *(partial(update_edges, *item) for item in tables.items()),
        )
        if valid_edges.count or not self._store.exists(_INHERITED_ROLES_TABLE):
            paths = shortest_paths(self._nesting.read(version).toDF("src", "dst"))
            self._store.write(
                _INHERITED_ROLES_TABLE,
                paths.select("src", "dst").toDF(*EDGE_KEYS),
                version,
            )

    def users_holding(self, holders: DataFrame, version: int) -> DataFrame:
        """Return the users who are in `holders` or have a role in it, as a `principal` column."""
        roles = holders.toDF("role_name")
        inheriting_roles = self._store.read(_INHERITED_ROLES_TABLE).join(
            roles, "role_name", "left_semi"
        )
        roles = checkpoint(
            union_by_name(
                roles, inheriting_roles.selectExpr("member_name AS role_name")
            ).distinct()
        )
        members = self._users_of.matching(roles, version).selectExpr(
            "member_name AS principal"
        )
        users = self._principals.filter("kind = 'user'")
        return union_by_name(
            members, holders.join(users, "principal", "left_semi")
        ).distinct()

    def holdings(self, users: DataFrame, version: int) -> DataFrame:
        """Return `(principal, holder)` pairs mapping each user to itself and all its roles."""
        edges = self._roles_of.matching(users.toDF("member_name"), version)
        direct = edges.toDF("principal", "via")
        inherited = direct.join(
            self._store.read(_INHERITED_ROLES_TABLE).toDF("via", "holder"), "via"
        )
        return union_by_name(
            users.selectExpr("principal", "principal AS holder"),
            direct.toDF("principal", "holder"),
            inherited.drop("via"),
        ).distinct()


class ReaderUpdater:
    """Maintains the `readers` of each sensitive column, recomputing only affected users.

    A user is affected if they now hold a principal whose entries or memberships changed. This
    covers users who lost a role, since they still hold the member side of the first removed edge.
    The transitive closure of roles is recomputed only when a batch changes a role-to-role edge.
    """

    def __init__(self, store: Store, principals: DataFrame, catalog: DataFrame):
        self._targets = checkpoint(select_targets(catalog.filter("is_sensitive")))
        self._entries = PolicyEntryUpdater(store, filed_by="principal")
        self._memberships = _MembershipUpdater(store, principals)
        self.table = LiveTable(store, "readers", ["principal"])

    def __call__(self, batch_df: DataFrame, version: int) -> None:
        membership_changes = batch_df.filter(IS_EDGE_OP)
        affected_entries, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: self._entries(batch_df.filter(f"NOT {IS_EDGE_OP}"), version),
            lambda: self._memberships(membership_changes, version),
        )
        entry_holders = with_covering_entries(
            self._targets, affected_entries
        ).selectExpr("holder AS principal")
        changed_principals = checkpoint(
            union_by_name(
                entry_holders, membership_changes.selectExpr("member_name AS principal")
            ).distinct()
        )
        affected_users = checkpoint(
            self._memberships.users_holding(changed_principals, version)
        )
        user_holders = checkpoint(self._memberships.holdings(affected_users, version))
        holders = user_holders.selectExpr("holder AS principal").distinct()
        entries = self._entries.table.matching(holders, version)
        rules = measure(with_covering_entries(self._targets, entries))
        grouped_rules = fan_out_join(user_holders, rules, ["holder"]).groupBy(
            "principal", *COLUMN_KEYS
        )
        allowed = (
            grouped_rules.agg(F.expr(EFFECT_EXPR))
            .filter("effect = 'ALLOW'")
            .drop("effect")
        )
        self.table.replace(version, affected_users, allowed)
