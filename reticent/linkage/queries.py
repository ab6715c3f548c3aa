"""Jobs that maintain the pseudonym map, publish releases and run linkage attacks on them.

Maps are stored under `restricted/` and releases under `public/`, so that they can have
different storage permissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.access.catalog import select_targets
from reticent.access.policy import Policy
from reticent.functions.secrets import TRIAL_SECRET
from reticent.functions.sets import to_sorted_string
from reticent.linkage import pseudonyms, releases
from reticent.linkage.attacks import (
    alignment_scores,
    profile_join_keys,
    rows_with_shared_key,
    join_on_unique_keys,
)
from reticent.linkage.releases import PSEUDONYM_MAP_PATH
from reticent.operators.execution import run_concurrently
from reticent.personnel.changes import merge_changes
from reticent.personnel.lookups import POSITION_COLUMNS
from reticent.sources.store import Store
from reticent.sources.tables import read_table, read_tables

# Sort columns for each attack, as (names release, salaries release).
SORT_ORDERS = {
    "emp_id": ("emp_id", "emp_id"),
    "public_id": ("name_public_id", "salary_public_id"),
    "value": ("full_name", "salary"),
}


def keyed_pseudonym_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    secret: str = TRIAL_SECRET,
    epoch: int = 0,
) -> DataFrame:
    """Assign each employee deterministic pseudonyms that cannot be linked without `secret`.

    The map is stored as the snapshot for its epoch. The secret is never stored.
    """
    mapping = pseudonyms.build_keyed_map(
        read_table(spark, data_dir, "employees"), secret, epoch
    )
    return Store(spark, out_dir).write(f"restricted/keyed_map/epoch-{epoch}", mapping)


def extend_pseudonyms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign random pseudonyms to unmapped employees, preserving all existing pseudonyms.

    Later runs extend the stored map, so they also preserve the IDs generated by this run.
    """
    store = Store(spark, out_dir)
    employees, original_map = read_tables(spark, data_dir, "employees", "admin_map")
    current_map = original_map
    if store.exists(PSEUDONYM_MAP_PATH):
        current_map = original_map.unionByName(
            store.read(PSEUDONYM_MAP_PATH).join(original_map, "emp_id", "left_anti")
        )
    stored_map = store.write(
        PSEUDONYM_MAP_PATH, pseudonyms.extend_map(current_map, employees)
    )
    return pseudonyms.flag_new_rows(stored_map, original_map)


def rotate_pseudonyms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace every pseudonym in the map with a new random one and write a new snapshot."""
    rotated_map = pseudonyms.build_random_map(read_table(spark, data_dir, "admin_map"))
    return Store(spark, out_dir).write(PSEUDONYM_MAP_PATH, rotated_map)


def pseudonym_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the map before a release for unmapped or former employees and null or reused IDs."""
    return pseudonyms.find_map_problems(
        *read_tables(spark, data_dir, "admin_map", "employees")
    )


def pseudonymized_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish names and salaries separately, keyed and sorted by the stored pseudonyms.

    `report` records how many employees were excluded because they are missing from the map.
    """
    store = Store(spark, out_dir)
    employees, mapping = read_tables(spark, data_dir, "employees", "admin_map")
    sorted_dfs = releases.sorted_releases(employees, mapping)
    report = pseudonyms.find_unmapped_keys(employees, mapping).selectExpr(
        "count(1) AS employees_left_out"
    )
    published, _ = run_concurrently(
        spark,
        lambda: releases.publish_releases(store, sorted_dfs),
        lambda: store.write("report", report),
    )
    return releases.union_releases(published)


def unlinkability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches of every candidate join between the two pseudonymized releases."""
    release_dfs = releases.pseudonymized_releases(
        *read_tables(spark, data_dir, "employees", "admin_map")
    )
    return profile_join_keys(release_dfs["names"], release_dfs["salaries"])


def pseudonym_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two releases on their pseudonyms, as an attacker would; a valid map yields no rows.

    Each matched name and salary is listed once, with its number of candidates in the other
    release, so a heavily reused pseudonym does not cause join fan-out.
    """
    release_dfs = releases.pseudonymized_releases(
        *read_tables(spark, data_dir, "employees", "admin_map")
    )
    return rows_with_shared_key(
        releases.union_releases(release_dfs), "release_name", "public_id"
    )


def pseudonym_map_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users who can re-identify people because they can read at least two map columns."""
    policy = Policy.read(spark, data_dir)
    map_columns = select_targets(policy.catalog.filter("object_name = 'admin_map'"))
    readers = policy.allowed(policy.users, map_columns).groupBy("principal")
    readable_columns = to_sorted_string("collect_list(column_name)").alias(
        "map_columns"
    )
    return readers.agg(readable_columns, F.expr("count(1) AS n_columns")).filter(
        "n_columns > 1"
    )


def linkage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people uniquely identified by department and title in a directory and salary release."""
    employees, mapping = read_tables(spark, data_dir, "employees", "admin_map")
    salaries = employees.join(mapping.filter("salary_public_id IS NOT NULL"), "emp_id")
    return join_on_unique_keys(
        employees.select(*POSITION_COLUMNS, "full_name"),
        salaries.select(*POSITION_COLUMNS, "salary_public_id", "salary"),
        POSITION_COLUMNS,
    )


def order_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many names and salaries match by row position in two sorted releases."""
    employees, mapping = read_tables(spark, data_dir, "employees", "admin_map")
    return alignment_scores(
        employees.join(mapping.dropna(), "emp_id"), "emp_id", SORT_ORDERS
    )


def rotation_relink_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows still linkable after rotation by a salary unique in two successive releases."""
    employees, mapping, changes = read_tables(
        spark, data_dir, "employees", "admin_map", "employee_changes"
    )
    old_release = employees.join(mapping, "emp_id").selectExpr(
        "salary", "emp_id AS old_emp_id", "salary_public_id AS old_public_id"
    )
    new_release = merge_changes(employees, changes).selectExpr(
        "salary", "emp_id AS new_emp_id"
    )
    return join_on_unique_keys(old_release, new_release, ["salary"]).selectExpr(
        "salary",
        "old_emp_id",
        "new_emp_id",
        "old_public_id",
        "old_emp_id = new_emp_id AS is_correct",
    )
