"""The user-facing personnel database: five base tables and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reticent.aggregates.guards import guarded_averages
from reticent.linkage.releases import pseudonymized_releases, split_releases
from reticent.personnel.lookups import compute_bonuses, get_job_positions
from reticent.sources.schemas import PERSONNEL_TABLES
from reticent.sources.tables import read_tables


def load_tables_and_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return all tables and views in the personnel database, keyed by catalog object name."""
    tables = read_tables(spark, data_dir, *PERSONNEL_TABLES)
    employees, admin_map, departments, titles, bonus_map = tables
    keyed = split_releases(employees)
    pseudonymized = pseudonymized_releases(employees, admin_map)
    averages = guarded_averages(employees, ["dept_id"], "salary")
    return {
        **dict(zip(PERSONNEL_TABLES, tables, strict=True)),
        "v_staff_full": employees.select("emp_id", "full_name", "salary"),
        "v_staff_names": keyed["names"],
        "v_staff_pay": keyed["salaries"],
        "v_anon_names": pseudonymized["names"],
        "v_anon_pay": pseudonymized["salaries"],
        "v_staff_posts": get_job_positions(employees, departments),
        "v_staff_bonus": compute_bonuses(employees, titles, bonus_map),
        "v_dept_pay": averages.toDF("dept_id", "avg_salary", "group_size"),
    }
