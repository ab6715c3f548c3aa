"""Jobs that maintain and validate the employee table.

Jobs that write output use `out_dir`, which defaults to a new directory under the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.operators.constraints import count_violations
from reticent.operators.execution import checkpoint, run_concurrently
from reticent.operators.joins import union_by_name
from reticent.operators.ordering import top_n
from reticent.operators.rows import add_columns, append_rows, delete_rows
from reticent.personnel import lookups
from reticent.personnel.changes import (
    VALUE_COLUMNS,
    apply_updates,
    merge_changes,
    find_new_hires,
    find_rejected_changes,
    with_verdict,
)
from reticent.sources.schemas import PERSONNEL_TABLES, TABLES
from reticent.sources.store import Store
from reticent.sources.tables import read_table, read_tables


def validate_employee_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each change against the employee table's constraints.

    Writes valid changes to `valid_changes` and invalid ones, with the first constraint that
    each violates, to `quarantine`.
    """
    store = Store(spark, out_dir)
    changes = read_table(spark, data_dir, "employee_changes")
    validated = checkpoint(with_verdict(changes.dropDuplicates(["change_id"])))
    outputs = run_concurrently(
        spark,
        lambda: store.write("valid_changes", validated.filter("verdict = 'valid'")),
        lambda: store.write("quarantine", validated.filter("verdict <> 'valid'")),
    )
    return union_by_name(*outputs).select("change_id", "op", "emp_id", "verdict")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the constraint violations that appending all inserts unvalidated would cause."""
    employees, changes = read_tables(spark, data_dir, "employees", "employee_changes")
    inserts = (
        changes.filter("op = 'INSERT'")
        .select("change_id", "emp_id", *VALUE_COLUMNS)
        .distinct()
    )
    return count_violations(
        append_rows(employees, inserts.drop("change_id")), TABLES["employees"]
    )


def append_new_employees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new hires to a stored copy of the employee table, keeping its primary key unique.

    Each run appends only the hires missing from `employees`. All other inserts are written to
    `refused_inserts`.
    """
    store = Store(spark, out_dir)
    employees, changes = read_tables(spark, data_dir, "employees", "employee_changes")
    base_snapshot, new_hires = run_concurrently(
        spark,
        lambda: store.write("employees", employees, version=0),
        lambda: checkpoint(find_new_hires(employees, changes)),
    )
    missing_hires = new_hires.join(
        store.read_appended("employees"), "emp_id", "left_anti"
    )
    new_rows = append_rows(
        base_snapshot.limit(0), missing_hires.select("emp_id", *VALUE_COLUMNS)
    )
    inserts = with_verdict(
        changes.filter("op = 'INSERT'").dropDuplicates(["change_id"])
    )
    rejected_inserts = inserts.join(new_hires, "change_id", "left_anti")
    rejected_inserts = rejected_inserts.replace("valid", "duplicate_key", "verdict")
    run_concurrently(
        spark,
        lambda: store.write("employees", new_rows),
        lambda: store.write("refused_inserts", rejected_inserts),
    )
    return (
        store.read_appended("employees")
        .join(base_snapshot.selectExpr("emp_id", "true AS was_there"), "emp_id", "left")
        .selectExpr(
            "emp_id", *VALUE_COLUMNS, "label_level", "was_there IS NULL AS is_new"
        )
    )


def update_employees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the logged updates, including those that set null, and write a new snapshot."""
    employees, changes = read_tables(spark, data_dir, "employees", "employee_changes")
    updated = checkpoint(apply_updates(employees, changes))
    Store(spark, out_dir).write("employees", updated.select(*employees.columns))
    return updated.select("emp_id", *VALUE_COLUMNS, "updates_applied")


def delete_employees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove every employee with a delete in the change log and write the remaining rows."""
    employees, changes = read_tables(spark, data_dir, "employees", "employee_changes")
    remaining = delete_rows(employees, changes.filter("op = 'DELETE'").select("emp_id"))
    return (
        Store(spark, out_dir)
        .write("employees", remaining)
        .select("emp_id", *VALUE_COLUMNS)
    )


def merge_employee_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the full change log into the employee table, as if applied sequentially.

    Writes a new snapshot of `employees`, and writes invalid changes and rejected inserts to
    `quarantine`. A run always starts from the input table, so no change is applied twice.
    """
    store = Store(spark, out_dir)
    employees, changes = read_tables(spark, data_dir, "employees", "employee_changes")
    merged, _ = run_concurrently(
        spark,
        lambda: store.write("employees", merge_changes(employees, changes)),
        lambda: store.write("quarantine", find_rejected_changes(employees, changes)),
    )
    return merged.select("emp_id", *VALUE_COLUMNS, "label_level")


def add_columns_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add department and title to a stored three-column table and backfill them from updates.

    The original and backfilled tables are two versions of `employees`. Schema evolution rewrites
    no data: the new columns read as null in existing rows until they are backfilled.
    """
    store = Store(spark, out_dir)
    employees, changes = read_tables(spark, data_dir, "employees", "employee_changes")
    base_snapshot = store.write(
        "employees", employees.select("emp_id", "full_name", "salary")
    )
    new_columns = {
        column: TABLES["employees"].columns[column] for column in ("dept_id", "title")
    }
    backfilled = apply_updates(
        add_columns(base_snapshot, new_columns), changes, list(new_columns)
    )
    return store.write("employees", backfilled.drop("updates_applied"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees omitted from the published views due to a missing lookup row or pseudonym."""
    return lookups.find_orphans(*read_tables(spark, data_dir, *PERSONNEL_TABLES))


def top_salaries(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Rank the `n` highest-paid employees, whose salaries are outliers in any release."""
    employees = read_table(spark, data_dir, "employees").select(
        "emp_id", *VALUE_COLUMNS
    )
    return top_n(employees, n, [F.desc("salary"), "emp_id"], "salary_rank")


def employee_bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confidential view of each employee's bonus, from title, grade and department."""
    return lookups.compute_bonuses(
        *read_tables(spark, data_dir, "employees", "titles", "bonus_map")
    )


def employee_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seemingly non-sensitive view of each employee's department name and title."""
    return lookups.get_job_positions(
        *read_tables(spark, data_dir, "employees", "departments")
    )
