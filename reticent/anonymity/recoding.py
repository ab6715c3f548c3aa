"""Local recoding and microaggregation: anonymization within small groups of similar records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reticent.functions.money import truncated_mean
from reticent.operators.execution import checkpoint
from reticent.operators.joins import null_safe_join, union_by_name
from reticent.operators.ordering import with_row_number
from reticent.personnel.lookups import POSITION_COLUMNS

# Grouping keys that define a neighbourhood, from most to least specific.
NEIGHBOURHOODS = [
    ["dept_id", "title"],
    ["dept_id", "grade"],
    ["division", "title"],
    ["division", "grade"],
    ["grade"],
]
# Maps each output column to its (exact, coarse) source columns. The final level is '*'.
RECODED_COLUMNS = {"unit": ("dept_id", "division"), "post": ("title", "grade")}


def with_group_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Split each key's sorted rows into groups of `k`, numbered from 1 as `group_no`.

    Remaining rows go in the last group. `group_no` is null for keys with fewer than `k` rows.
    """
    group_counts = df.groupBy(*keys).agg(F.expr(f"count(1) div {k} AS _n_groups"))
    group_no_expr = f"nullif(least((_position - 1) div {k} + 1, _n_groups), 0)"
    ranked = null_safe_join(
        with_row_number(df, keys, order_by, "_position"), group_counts, keys
    )
    return ranked.selectExpr(*df.columns, f"{group_no_expr} AS group_no")


def microaggregate(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreaker_col: str, k: int
) -> DataFrame:
    """Add `group_no`, `group_size` and `masked`, the mean of at least `k` adjacent values."""
    # Groups have fewer than 2 * k rows, so window partitions stay small even for skewed keys.
    window = Window.partitionBy(*keys, "group_no")
    return (
        with_group_number(df, keys, [value_col, tiebreaker_col], k)
        .withColumns(
            {
                "_n": F.count("group_no").over(window),
                "_total": F.sum(value_col).over(window),
            }
        )
        .withColumn("group_size", F.expr("nullif(_n, 0)"))
        .withColumn("masked", truncated_mean("_total", "_n"))
        .drop("_n", "_total")
    )


def _assign_neighbourhoods(employees: DataFrame, k: int) -> DataFrame:
    """Map each position to the finest `neighbourhood` with at least `k` unassigned employees."""
    unassigned = employees.groupBy(*POSITION_COLUMNS, "division", "grade").count()
    assignments = []
    for level, keys in enumerate(NEIGHBOURHOODS):
        sizes = unassigned.groupBy(*keys).agg(F.expr("sum(count) AS size"))
        candidates = checkpoint(null_safe_join(unassigned, sizes, keys))
        keys_sql = ", ".join(f"string({column})" for column in keys)
        assignments.append(
            candidates.filter(f"size >= {k}").selectExpr(
                *POSITION_COLUMNS,
                f"{level} AS looseness",
                f"array({keys_sql}) AS neighbourhood",
            )
        )
        unassigned = candidates.filter(f"size < {k}").drop("size")
    return union_by_name(
        *assignments,
        unassigned.selectExpr(*POSITION_COLUMNS, f"{len(NEIGHBOURHOODS)} AS looseness"),
    )


def _with_class_id(employees: DataFrame, k: int) -> DataFrame:
    """Add a `class_id` shared by at least `k` employees, or null if there are fewer in total."""
    assigned = checkpoint(
        null_safe_join(
            employees, _assign_neighbourhoods(employees, k), POSITION_COLUMNS
        )
    )
    numbered = with_group_number(
        assigned, ["looseness", "neighbourhood"], ["salary", "emp_id"], k
    )
    class_id_expr = (
        "nvl2(group_no, struct(looseness, neighbourhood, group_no), NULL) AS class_id"
    )
    grouped = checkpoint(numbered.selectExpr(*employees.columns, class_id_expr))
    # Merge any remaining employees (fewer than k) into the coarsest class to limit information loss.
    fallback_class_id = grouped.selectExpr("max(class_id)").scalar()
    return grouped.withColumn("class_id", F.coalesce("class_id", fallback_class_id))


def recode_locally(employees: DataFrame, k: int) -> DataFrame:
    """Return a generalized record for each `emp_id`, shared by at least `k` employees.

    `employees` must have `dept_id`, `division`, `title`, `grade` and `salary`. Rows are grouped
    into the finest possible neighbourhoods and split by salary into classes of about `k`. Each
    class gets the finest `unit` and `post` common to all its members, and their salary range.
    """
    # Classes have fewer than 3 * k rows, so window partitions stay small.
    window = Window.partitionBy("class_id")
    uniformity_flags = {
        f"same_{column}": F.expr(f"min(struct({column}))").over(window)
        == F.expr(f"max(struct({column}))").over(window)
        for source_columns in RECODED_COLUMNS.values()
        for column in source_columns
    }
    salary_bounds = {
        "salary_low": F.min("salary").over(window),
        "salary_high": F.max("salary").over(window),
    }
    classes = _with_class_id(employees, k).filter("class_id IS NOT NULL")
    levels = classes.withColumns({**uniformity_flags, **salary_bounds}).selectExpr(
        "*",
        *(
            f"CASE WHEN same_{exact} THEN 0 WHEN same_{coarse} THEN 1 ELSE 2 END AS {name}_level"
            for name, (exact, coarse) in RECODED_COLUMNS.items()
        ),
    )
    return levels.selectExpr(
        "emp_id",
        *(
            f"array(string({exact}), {coarse}, '*')[{name}_level] AS {name}"
            for name, (exact, coarse) in RECODED_COLUMNS.items()
        ),
        *salary_bounds,
        *(f"{name}_level" for name in RECODED_COLUMNS),
    )
