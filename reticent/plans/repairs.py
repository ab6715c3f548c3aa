"""Policy changes that remediate leaks. Each appends only log entries that are not yet active."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.access import views
from reticent.access.catalog import COLUMN_KEYS, ENTRY_KEYS, view_rows
from reticent.access.logs import (
    EDGE_KEYS,
    LOG_ORDER,
    IS_EDGE_OP,
    append_to_log,
    build_drop_object_ops,
    active_entries,
    build_revoke_ops,
)
from reticent.access.policy import Policy
from reticent.dependencies.closure import Dependencies
from reticent.dependencies.views import ViewInference
from reticent.operators.execution import (
    checkpoint,
    run_concurrently,
    measure,
    checkpoint_with_stats,
)
from reticent.operators.joins import union_by_name
from reticent.operators.ordering import last_row_per_group, with_row_number

# Catalog views that expose names and salaries under the real key, and their replacements.
KEYED_VIEWS = ("v_staff_names", "v_staff_pay")
RELEASE_VIEWS = {
    "names": "v_anon_names",
    "salaries": "v_anon_pay",
    "averages": "v_dept_pay",
}

SAFE_PREFIX = "safe."

_POLICY_CHANGE_COLUMNS = ["op", *ENTRY_KEYS]


def is_release() -> Column:
    return F.col("object_name").isin(*RELEASE_VIEWS.values())


def revoke_membership(log: DataFrame, member: str, role: str) -> DataFrame:
    """Return the membership log after removing `member` from `role`."""
    edge_ops = log.filter(IS_EDGE_OP).filter(
        (log.member_name == member) & (log.role_name == role)
    )
    drop_op = (
        last_row_per_group(edge_ops, EDGE_KEYS, LOG_ORDER)
        .filter("op = 'ADD'")
        .withColumn("op", F.lit("DROP"))
    )
    return append_to_log(log, drop_op)


def build_map_denials(spark: SparkSession, principal: str) -> DataFrame:
    """Build entries denying `principal` the pseudonym map, and CREATE VIEW to prevent a bypass."""
    values_sql = "('DENY', :who, 'SELECT', 'admin_map', '*'), ('DENY', :who, 'CREATE VIEW', '*', '*')"
    return spark.sql(f"VALUES {values_sql}", {"who": principal}).toDF(
        *_POLICY_CHANGE_COLUMNS
    )


def build_read_grants(objects: DataFrame, principal: str) -> DataFrame:
    """Build entries granting `principal` SELECT on all columns of each `object_name`."""
    literals = (F.lit(value) for value in ("GRANT", principal, "SELECT"))
    return objects.select(*literals, "object_name", F.lit("*")).toDF(
        *_POLICY_CHANGE_COLUMNS
    )


def deny_map_access(policy_log: DataFrame, principal: str) -> DataFrame:
    """Append the entries from `build_map_denials` that are not already active."""
    denials = build_map_denials(policy_log.sparkSession, principal)
    missing = denials.join(
        active_entries(policy_log), _POLICY_CHANGE_COLUMNS, "left_anti"
    )
    return append_to_log(policy_log, missing)


def _republish_objects(
    policy_log: DataFrame, withdrawn: DataFrame, published: DataFrame, principal: str
) -> DataFrame:
    """Return the log after dropping the `withdrawn` objects and recreating the `published` ones.

    Each published object ends up with a single entry, which grants `principal` read access.
    """
    grants = build_read_grants(published, principal)
    current_entries = active_entries(policy_log).join(
        published, "object_name", "left_semi"
    )
    differences = (
        union_by_name(grants, current_entries)
        .groupBy(*_POLICY_CHANGE_COLUMNS)
        .count()
        .filter("count = 1")
    )
    new_grants = checkpoint(grants.join(differences, "object_name", "left_semi"))
    return append_to_log(
        policy_log,
        build_drop_object_ops(union_by_name(withdrawn, new_grants)),
        new_grants,
    )


def replace_keyed_views(policy: Policy, principal: str) -> tuple[Policy, DataFrame]:
    """Withdraw the keyed views and all their downstream views, and publish the release views.

    Also returns each affected `object_name` with its `action`.
    """
    view_columns = checkpoint(view_rows(policy.catalog))
    view_names = view_columns.select("object_name").distinct()
    keyed_views = view_names.filter(F.col("object_name").isin(*KEYED_VIEWS))
    normalized_catalog = union_by_name(
        view_columns.withColumn("object_kind", F.lit("view")),
        policy.catalog.join(view_names, "object_name", "left_anti"),
    )
    downstream = views.trace_lineage(normalized_catalog).join(
        keyed_views.toDF("source_object"), "source_object"
    )
    withdrawn = union_by_name(
        keyed_views, downstream.selectExpr("view_name AS object_name")
    ).distinct()
    withdrawn = checkpoint(withdrawn.filter(~is_release()))
    published = view_names.filter(is_release())
    repaired = replace(
        policy,
        policy_log=_republish_objects(
            policy.policy_log, withdrawn, published, principal
        ),
        catalog=policy.catalog.join(withdrawn, "object_name", "left_anti"),
    )
    return repaired, union_by_name(
        withdrawn.selectExpr("*", "'withdrawn' AS action"),
        published.selectExpr("*", "'published' AS action"),
    )


def _find_inference_columns(
    columns: DataFrame, dependencies: Dependencies
) -> DataFrame:
    """Find the columns that complete an inference in each rejected view, checking in name order.

    An attribute's `since` is the position of its first column, so a single closure finds the first
    position at which a view leaks a sensitive attribute. Each iteration drops that column and
    rechecks the rest.
    """
    rejected_views = ViewInference(columns, dependencies).rejected
    exposed = columns.join(rejected_views, "object_name", "left_semi").filter(
        "attribute_name IS NOT NULL"
    )
    ranked = with_row_number(
        exposed.select(*COLUMN_KEYS, "attribute_name"), COLUMN_KEYS[:1], COLUMN_KEYS[1:]
    )
    remaining = checkpoint_with_stats(
        ranked.toDF("owner", "column_name", "attribute", "since")
    )
    dropped_dfs = []
    while True:
        facts = remaining.groupBy("owner", "attribute").agg(
            F.expr("min(since) AS since")
        )
        leaks = dependencies.only_sensitive(dependencies.derive(facts))
        first_leaks = leaks.groupBy("owner").agg(F.expr("min(since) AS first_leak"))
        # Each iteration runs a full nested loop, so reset the size estimate every time.
        measured = measure(
            remaining.join(first_leaks, "owner"), "since = first_leak", step=0
        )
        dropped_dfs.append(measured.rows.filter(measured.condition))
        if not measured.count:
            return (
                union_by_name(*dropped_dfs)
                .select("owner", "column_name")
                .toDF(*COLUMN_KEYS)
            )
        remaining = measured.rows.filter("since <> first_leak").drop("first_leak")


def _with_column_outcomes(
    columns: DataFrame, bypasses: DataFrame, dependencies: Dependencies
) -> DataFrame:
    """Add the `outcome` of each column of a leaking view: 'bypass', 'inference' or 'kept'."""
    bypass_columns = (
        bypasses.select(*views.VIEW_COLUMN_KEYS).distinct().toDF(*COLUMN_KEYS)
    )
    remaining = columns.join(bypass_columns, COLUMN_KEYS, "left_anti").withColumn(
        "object_kind", F.lit("view")
    )
    inference_columns = _find_inference_columns(
        checkpoint_with_stats(remaining), dependencies
    )
    dropped = union_by_name(
        bypass_columns.selectExpr("*", "'bypass' AS outcome"),
        inference_columns.selectExpr("*", "'inference' AS outcome"),
    )
    return columns.join(dropped, COLUMN_KEYS, "left").fillna("kept", ["outcome"])


def secure_views(
    policy: Policy, spare_releases: bool = False
) -> tuple[Policy, DataFrame]:
    """Revoke the grants that enable bypasses or inferences and migrate them to safe views.

    Also returns the catalog rows of the leaking views, each with its `outcome`.
    """
    is_exempt = is_release() & F.lit(spare_releases)
    grants = policy.entries.filter("op = 'GRANT' AND privilege = 'SELECT'").filter(
        ~is_exempt
    )

    def analyze_bypasses() -> tuple[DataFrame, DataFrame]:
        direct_bypasses = checkpoint(views.find_direct_bypasses(policy, ~is_exempt))
        return direct_bypasses, checkpoint(
            views.find_bypass_grants(direct_bypasses, policy)
        )

    def analyze_inferences() -> tuple[Dependencies, DataFrame]:
        catalog_deps = Dependencies(policy.catalog)
        active_grants = checkpoint(grants.select("principal", *COLUMN_KEYS))
        return catalog_deps, checkpoint(
            ViewInference(policy.catalog, catalog_deps).grants_to_revoke(active_grants)
        )

    (bypasses, bypass_grants), (dependencies, inference_grants) = run_concurrently(
        policy.catalog.sparkSession, analyze_bypasses, analyze_inferences
    )
    leaking_views = union_by_name(
        bypass_grants, inference_grants.filter("cause = 'view'")
    ).select("object_name")
    columns = policy.catalog.join(leaking_views, "object_name", "left_semi")
    outcomes = checkpoint(_with_column_outcomes(columns, bypasses, dependencies))

    retained_columns = outcomes.filter("outcome = 'kept'").select(
        *policy.catalog.columns
    )
    revoked = (
        union_by_name(bypass_grants, inference_grants)
        .select("principal", *COLUMN_KEYS)
        .distinct()
    )
    retained_keys = retained_columns.selectExpr(
        "object_name", "explode(array(column_name, '*')) AS column_name"
    )
    migrated_entries = union_by_name(
        revoked.selectExpr("*", "'GRANT' AS op", "'SELECT' AS privilege"),
        policy.entries.filter("op = 'DENY' AND privilege = 'SELECT'"),
    ).join(retained_keys, COLUMN_KEYS, "left_semi")
    safe_views = rename_to_safe_views(retained_columns)
    migrated_entries = rename_to_safe_views(migrated_entries)
    repaired = replace(
        policy,
        policy_log=append_to_log(
            policy.policy_log,
            build_revoke_ops(revoked),
            build_drop_object_ops(safe_views),
            migrated_entries,
        ),
        catalog=union_by_name(
            policy.catalog.join(safe_views, "object_name", "left_anti"), safe_views
        ),
    )
    return repaired, outcomes


def rename_to_safe_views(df: DataFrame) -> DataFrame:
    """Prefix each `object_name` so that it refers to the object's safe replacement view."""
    return df.withColumn("object_name", F.concat(F.lit(SAFE_PREFIX), "object_name"))
