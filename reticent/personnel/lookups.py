"""Enrich employees with the department, title and bonus lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reticent.operators.joins import null_safe_join

POSITION_COLUMNS = ["dept_id", "title"]


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join a lookup table so that skewed keys can be split. Null keys never match."""
    return null_safe_join(df, lookup_df.dropna(subset=join_keys), join_keys, how)


def with_grade(employees: DataFrame, titles: DataFrame, how: str = "left") -> DataFrame:
    """Add the `grade` of each row's title."""
    return _join_lookup(
        employees, titles.withColumnRenamed("title_name", "title"), ["title"], how
    )


def with_lookups(
    employees: DataFrame,
    departments: DataFrame,
    titles: DataFrame,
    bonus_map: DataFrame | None = None,
) -> DataFrame:
    """Left join the lookup tables, leaving their columns null for unmatched rows."""
    enriched = _join_lookup(
        with_grade(employees, titles), departments, ["dept_id"], "left"
    )
    if bonus_map is None:
        return enriched
    return _join_lookup(enriched, bonus_map, ["dept_id", "grade"], "left")


def compute_bonuses(
    employees: DataFrame, titles: DataFrame, bonus_map: DataFrame
) -> DataFrame:
    """Return the `bonus` of each employee whose department and grade match a bonus rule."""
    employees_with_grade = with_grade(employees, titles, "inner")
    return employees_with_grade.join(bonus_map, ["dept_id", "grade"]).select(
        "emp_id", "bonus"
    )


def get_job_positions(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return each employee's `dept_name` and `title` without exposing `dept_id`."""
    return employees.join(departments, "dept_id").select("emp_id", "dept_name", "title")


def find_orphans(
    employees: DataFrame,
    admin_map: DataFrame,
    departments: DataFrame,
    titles: DataFrame,
    bonus_map: DataFrame,
) -> DataFrame:
    """Return one row per employee and unmatched lookup table, identified by `problem`."""
    enriched = with_lookups(
        employees,
        departments.selectExpr("dept_id", "true AS department"),
        titles.selectExpr("title_name", "grade", "true AS known_title"),
        bonus_map.selectExpr("dept_id", "grade", "true AS bonus_rule"),
    ).join(admin_map.selectExpr("emp_id", "true AS pseudonym"), "emp_id", "left")
    missing_flags = enriched.selectExpr(
        "emp_id",
        "department IS NULL AS no_department",
        "known_title IS NULL AS no_title",
        "bonus_rule IS NULL AS no_bonus_rule",
        "pseudonym IS NULL AS no_pseudonym",
    )
    return (
        missing_flags.unpivot("emp_id", None, "problem", "applies")
        .filter("applies")
        .drop("applies")
    )
