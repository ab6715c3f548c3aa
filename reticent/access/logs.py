"""Derive the current state from the policy and membership logs, and append events to them.

Events are applied in (`ts`, `seq`) order, regardless of arrival order or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access.catalog import ENTRY_KEYS
from reticent.operators.execution import checkpoint
from reticent.operators.joins import null_safe_join, union_by_name
from reticent.operators.ordering import last_row_per_group

EDGE_KEYS = ["member_name", "role_name"]
LOG_ORDER = ["ts", "seq"]
IS_ENTRY_OP = "op IN ('GRANT', 'DENY', 'REVOKE')"
IS_DROP_OBJECT_OP = "op = 'DROP_OBJECT'"
IS_EDGE_OP = "op IN ('ADD', 'DROP')"


def active_entries(policy_log: DataFrame) -> DataFrame:
    """Return the grants and denials that have not since been revoked or had their object dropped."""
    latest = last_row_per_group(
        policy_log.filter(IS_ENTRY_OP), ENTRY_KEYS, LOG_ORDER
    ).filter("op <> 'REVOKE'")
    drops = policy_log.filter(IS_DROP_OBJECT_OP).groupBy("object_name")
    last_drop = drops.agg(F.expr("max(struct(ts, seq)) AS dropped"))
    return (
        null_safe_join(latest, last_drop, ["object_name"], "left")
        .filter("dropped IS NULL OR dropped < struct(ts, seq)")
        .select(*ENTRY_KEYS, "op", "seq", "ts")
    )


def filter_valid_edges(edges: DataFrame, principals: DataFrame) -> DataFrame:
    """Keep the edges from a declared principal to a declared role, and add `member_kind`."""
    members = principals.selectExpr("principal AS member_name", "kind AS member_kind")
    roles = principals.filter("kind = 'role'").selectExpr("principal AS role_name")
    return edges.join(roles, "role_name", "left_semi").join(members, "member_name")


def active_edges(membership_log: DataFrame, principals: DataFrame) -> DataFrame:
    """Return the memberships that were added and have not since been dropped."""
    latest = last_row_per_group(
        membership_log.filter(IS_EDGE_OP), EDGE_KEYS, LOG_ORDER
    ).filter("op = 'ADD'")
    return filter_valid_edges(latest, principals).select(
        *EDGE_KEYS, "member_kind", "seq", "ts"
    )


def append_to_log(log: DataFrame, *batches: DataFrame) -> DataFrame:
    """Return `log` with `batches` appended, each timestamped after all preceding events.

    The new `seq` numbers are unique but not consecutive, which avoids coordination between tasks.
    """
    last_seq = log.selectExpr("coalesce(max(seq), 0)").scalar()
    last_ts = log.selectExpr("coalesce(max(ts), current_timestamp())").scalar()
    data_columns = [column for column in log.columns if column not in LOG_ORDER]
    events = union_by_name(
        *(
            batch.selectExpr(*data_columns, f"{n} AS step")
            for n, batch in enumerate(batches, 1)
        )
    )
    order_columns = {
        "seq": last_seq + F.expr("monotonically_increasing_id() + 1"),
        "ts": last_ts + F.expr("step * INTERVAL 1 SECOND"),
    }
    return union_by_name(
        log, checkpoint(events.withColumns(order_columns).select(*log.columns))
    )


def build_revoke_ops(grants: DataFrame) -> DataFrame:
    """Build a REVOKE event for each grant. A missing `privilege` column defaults to SELECT."""
    default_privilege = (
        [] if "privilege" in grants.columns else ["'SELECT' AS privilege"]
    )
    return grants.drop("op").selectExpr("*", "'REVOKE' AS op", *default_privilege)


def build_drop_object_ops(objects: DataFrame) -> DataFrame:
    """Build a DROP_OBJECT event for each distinct `object_name` in `objects`."""
    wildcard_exprs = (
        f"'*' AS {column}" for column in ENTRY_KEYS if column != "object_name"
    )
    return (
        objects.select("object_name")
        .distinct()
        .selectExpr("*", "'DROP_OBJECT' AS op", *wildcard_exprs)
    )
