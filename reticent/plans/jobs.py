"""The seven security review jobs.

Each job reads the input tables without modifying them, writes its side outputs to `out_dir` and
writes `result` last, so that table serves as the completion marker. Jobs that publish releases use
`release_dir` if it is given, where one job replaces the releases of another.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.access import views
from reticent.access.catalog import COLUMN_KEYS, all_targets
from reticent.access.logs import (
    append_to_log,
    build_drop_object_ops,
    active_entries,
    build_revoke_ops,
)
from reticent.access.policy import Policy
from reticent.aggregates import cohorts
from reticent.aggregates.guards import PUBLISHED_COLUMN_NAMES, guarded_averages
from reticent.dependencies.closure import Dependencies
from reticent.dependencies.queries import fd_chain_audit
from reticent.dependencies.views import ViewInference
from reticent.linkage import pseudonyms, releases
from reticent.operators.constraints import with_broken_rule
from reticent.operators.execution import (
    checkpoint,
    run_concurrently,
    require_empty,
    with_small_broadcasts,
)
from reticent.operators.joins import null_safe_join, union_by_name
from reticent.plans import repairs
from reticent.sources.schemas import PERSONNEL_TABLES, TABLES
from reticent.sources.store import Store
from reticent.sources.tables import read_table, read_tables

RESULT_TABLE = "result"
_MONEY_COLUMNS = {"employees": "salary", "bonus_map": "bonus"}


def _build_report(
    name: str, source: DataFrame, stored: DataFrame, rejected: DataFrame
) -> DataFrame:
    money_expr = f"CAST({_MONEY_COLUMNS.get(name, 'NULL')} AS decimal(28,4)) AS money"
    tagged_rows = union_by_name(
        source.selectExpr("1 AS was_read"),
        rejected.selectExpr("1 AS was_rejected"),
        stored.selectExpr("1 AS was_stored", money_expr),
    )
    return tagged_rows.selectExpr(
        f"'{name}' AS table_name",
        "count(was_read) AS rows_read",
        "count(was_rejected) AS rows_rejected",
        "count(was_stored) + count(was_rejected) - count(was_read) AS rows_added",
        "count(was_stored) AS rows_stored",
        "sum(money) AS money_total",
    )


def build_employee_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the five personnel tables, enforce constraints and assign pseudonyms to all employees.

    Writes valid rows to `database/<table>` and invalid rows, with the violated rule, to
    `rejected/<table>`. A rerun replaces a completed build or resumes an interrupted one,
    reusing the pseudonyms already written.
    """
    store = Store(spark, out_dir)
    tables = read_tables(spark, data_dir, *PERSONNEL_TABLES)
    inputs = dict(zip(PERSONNEL_TABLES, tables, strict=True))
    checks = (
        partial(with_broken_rule, df, TABLES[name]) for name, df in inputs.items()
    )
    validated = dict(zip(inputs, run_concurrently(spark, *checks), strict=True))
    valid_dfs = {
        n: df.filter("broken_rule IS NULL").drop("broken_rule")
        for n, df in validated.items()
    }
    valid_dfs["admin_map"] = pseudonyms.extend_map(
        valid_dfs["admin_map"], valid_dfs["employees"]
    )
    version = store.next_version(RESULT_TABLE)

    def load_table(name: str) -> DataFrame:
        invalid_rows = validated[name].filter("broken_rule IS NOT NULL")
        stored = store.write(f"database/{name}", valid_dfs[name], version)
        rejected = store.write(f"rejected/{name}", invalid_rows, version)
        return _build_report(name, inputs[name], stored, rejected)

    reports = run_concurrently(spark, *(partial(load_table, name) for name in inputs))
    return store.write(RESULT_TABLE, union_by_name(*reports), version)


@with_small_broadcasts
def view_bypass_remediation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Revoke the grants that let users read a denied column through a view, and verify the fix.

    Writes `findings`, a new `policy_log` and the `remaining_findings` from auditing that log,
    which can only come from database-wide grants. Returns the revoked entries.
    """
    store = Store(spark, out_dir)
    policy = Policy.read(spark, data_dir)
    lineage = policy.beside_roles(views.trace_lineage).filter("is_direct")
    findings = store.write("findings", views.find_bypasses(policy, lineage))
    revoked = checkpoint(views.find_bypass_grants(findings, policy))

    new_log = store.write(
        "policy_log", append_to_log(policy.policy_log, build_revoke_ops(revoked))
    )
    new_policy = policy.with_policy_log(new_log)
    remaining = store.write(
        "remaining_findings", views.find_bypasses(new_policy, lineage)
    )
    require_empty(
        views.find_bypass_grants(remaining, new_policy),
        "a view grant still gives a bypass",
    )
    return store.write(
        RESULT_TABLE, revoked.withColumnRenamed("object_name", "view_name")
    )


def _summarize_table_access(policy: Policy, object_name: str, suffix: str) -> DataFrame:
    """Return whether each principal with access to an object can read all columns and insert."""
    columns = policy.catalog.filter(F.col("object_name") == object_name)
    permissions = policy.allowed(targets=all_targets(columns))
    summary = permissions.groupBy("principal").agg(
        F.expr("count_if(privilege = 'SELECT') AS n_readable"),
        F.expr(f"bool_or(privilege = 'INSERT') AS insert_{suffix}"),
    )
    return summary.withColumn(
        "n_columns", columns.selectExpr("count(1)").scalar()
    ).selectExpr(
        "principal",
        f"n_readable > 0 AND n_readable = n_columns AS select_{suffix}",
        f"insert_{suffix}",
    )


def role_hierarchy_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    member: str = "roster_leads",
    role: str = "roster_writers",
    object_name: str = "employees",
) -> DataFrame:
    """Remove `member` from `role` and report read and insert access before and after.

    The resulting access is evaluated from the stored `membership_log`, with the DROP appended.
    """
    store = Store(spark, out_dir)
    policy = Policy.read(spark, data_dir)
    drop_op = spark.sql(
        "SELECT 'DROP' AS op, ? AS member_name, ? AS role_name", [member, role]
    )

    def apply_and_summarize() -> DataFrame:
        log = store.write(
            "membership_log", append_to_log(policy.hierarchy.membership_log, drop_op)
        )
        return _summarize_table_access(
            policy.with_membership_log(log), object_name, "after"
        )

    before, after = run_concurrently(
        spark,
        lambda: _summarize_table_access(policy, object_name, "before"),
        apply_and_summarize,
    )
    principals = policy.hierarchy.principals.select("principal", "kind")
    comparison = principals.join(before, "principal", "left").join(
        after, "principal", "left"
    )
    return store.write(RESULT_TABLE, comparison.fillna(False))


def split_release_linkage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Publish names and salaries separately, both keyed by the real `emp_id`, and rejoin them.

    Because these releases are linkable, their files are kept out of `public/`.
    """
    store = Store(spark, out_dir)
    release_dfs = releases.split_releases(read_table(spark, data_dir, "employees"))
    published = releases.publish_releases(
        Store(spark, release_dir or store.root), release_dfs
    )
    linked = published["names"].join(published["salaries"], "emp_id")
    # A scan does not guarantee file order, so sort again after reading the table back.
    return store.write(RESULT_TABLE, linked.orderBy("emp_id")).orderBy("emp_id")


def _grant_releases(policy_log: DataFrame, audience: str) -> DataFrame:
    """Return the log updated to grant `audience` the new releases and drop the keyed views."""

    def create_objects_df(*names: str) -> DataFrame:
        object_name_col = F.explode(F.lit(list(names))).alias("object_name")
        return policy_log.sparkSession.range(1).select(object_name_col)

    new_views = create_objects_df(
        *(repairs.RELEASE_VIEWS[name] for name in releases.RELEASE_COLUMNS)
    )
    return append_to_log(
        policy_log,
        repairs.build_map_denials(policy_log.sparkSession, audience),
        build_drop_object_ops(
            union_by_name(create_objects_df(*repairs.KEYED_VIEWS), new_views)
        ),
        repairs.build_read_grants(new_views, audience),
    )


def randomized_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
    audience: str = "all_staff",
) -> DataFrame:
    """Rotate pseudonyms, restrict access to the map, republish, and verify unlinkability.

    The map is written before anything is published and is reused when an interrupted run resumes.
    The new `policy_log` drops the keyed views, grants `audience` the new release views, and denies
    it access to the map and CREATE VIEW.
    """
    store = Store(spark, out_dir)
    employees, old_map, log = read_tables(
        spark, data_dir, "employees", "admin_map", "policy_log"
    )
    version = store.next_version(RESULT_TABLE)

    def republish() -> DataFrame:
        new_map = releases.store_fresh_map(store, employees, old_map, version)
        release_store = Store(spark, release_dir or store.root)
        return releases.publish_unlinkable(release_store, employees, new_map)

    published, _ = run_concurrently(
        spark,
        republish,
        lambda: store.write("policy_log", _grant_releases(log, audience), version),
    )
    return store.write(RESULT_TABLE, published, version)


def _find_grants_to_revoke(
    policy_log: DataFrame, view_inference: ViewInference
) -> DataFrame:
    grants = active_entries(policy_log).filter("op = 'GRANT' AND privilege = 'SELECT'")
    return view_inference.grants_to_revoke(
        checkpoint(grants.select("principal", *COLUMN_KEYS))
    )


def dependency_inference_control(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reject views that determine a hidden sensitive attribute and revoke the enabling grants.

    Writes `view_decisions`, the `derivable_bonuses` that show the exposure, and a new `policy_log`,
    which is rechecked to confirm that nothing is left to revoke. Returns the revoked entries.
    """
    store = Store(spark, out_dir)
    catalog, log = read_tables(spark, data_dir, "object_columns", "policy_log")
    inference, _ = run_concurrently(
        spark,
        lambda: ViewInference(catalog, Dependencies(catalog)),
        lambda: store.write("derivable_bonuses", fd_chain_audit(spark, data_dir)),
    )
    revoked, _ = run_concurrently(
        spark,
        lambda: checkpoint(_find_grants_to_revoke(log, inference)),
        lambda: store.write("view_decisions", inference.decisions()),
    )
    new_log = store.write("policy_log", append_to_log(log, build_revoke_ops(revoked)))
    require_empty(
        _find_grants_to_revoke(new_log, inference), "a rejected view is still granted"
    )
    return store.write(RESULT_TABLE, revoked)


def aggregate_inference_control(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Find the salaries inferable from cohort averages, and publish guarded averages instead.

    The cohort averages are published, audited to produce `revealed_salaries` and then withdrawn.
    `exposed_employees` appears only in the result, not in `public/department_averages`.
    """
    store = Store(spark, out_dir)
    cohort_members, employees = read_tables(
        spark, data_dir, "cohort_members", "employees"
    )
    members = cohorts.members_of(cohort_members, employees)
    try:
        differencing, _ = run_concurrently(
            spark,
            lambda: cohorts.Differencing(members),
            lambda: store.write("cohort_averages", cohorts.cell_averages(members)),
        )
        store.write("revealed_salaries", differencing.recovered_salaries())
    finally:
        store.withdraw("cohort_averages")

    averages = guarded_averages(employees, ["dept_id"], "salary").withColumnsRenamed(
        PUBLISHED_COLUMN_NAMES
    )
    published = Store(spark, release_dir or store.root).write(
        "public/department_averages", averages
    )
    exposed_by_dept = differencing.exposed_people().groupBy("dept_id")
    exposed_counts = exposed_by_dept.agg(F.expr("count(1) AS exposed_employees"))
    result = null_safe_join(published, exposed_counts, ["dept_id"], "left")
    return store.write(RESULT_TABLE, result.fillna(0, ["exposed_employees"]))
