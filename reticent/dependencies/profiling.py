"""Functional dependency profiling and discovery. Nulls compare as equal throughout."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import checkpoint, measure, spread
from reticent.operators.joins import fan_out_join, null_safe_join, union_by_name
from reticent.personnel.lookups import with_grade

# (LHS, RHS): one or two determinant columns and the dependent column.
Dependency = tuple[Sequence[str], str]


def profile_dependencies(
    df: DataFrame, dependencies: Sequence[Dependency]
) -> DataFrame:
    """Profile all `dependencies` in one pass, returning one row per `lhs`, `rhs` and LHS value.

    Each row has the LHS value (`left_1`, `left_2`), its row count (`n_rows`), the distinct RHS
    count (`n_values`) and the frequency of the most common RHS value (`n_agreeing`).
    """
    stack_rows = []
    for index, (lhs, rhs) in enumerate(dependencies):
        first, second = (*lhs, "NULL")[:2]
        stack_rows.append(f"{index}, string({first}), string({second}), string({rhs})")
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (test, left_1, left_2, value)"
    input_columns = dict.fromkeys(
        column for lhs, rhs in dependencies for column in (*lhs, rhs)
    )
    lhs_names = ", ".join(f"'{','.join(lhs)}'" for lhs, _ in dependencies)
    rhs_names = ", ".join(f"'{rhs}'" for _, rhs in dependencies)
    return (
        spread(df.groupBy(*input_columns).count())
        .selectExpr(stack_expr, "count")
        .groupBy("test", "left_1", "left_2", "value")
        .agg(F.expr("sum(count) AS n"))
        .groupBy("test", "left_1", "left_2")
        .agg(
            *map(
                F.expr,
                ["sum(n) AS n_rows", "count(1) AS n_values", "max(n) AS n_agreeing"],
            )
        )
        .selectExpr(
            f"array({lhs_names})[test] AS lhs", f"array({rhs_names})[test] AS rhs", "*"
        )
        .drop("test")
    )


def find_violations(df: DataFrame, dependencies: Sequence[Dependency]) -> DataFrame:
    """Return the LHS values that map to more than one RHS value."""
    return (
        profile_dependencies(df, dependencies).filter("n_values > 1").drop("n_agreeing")
    )


def discover_dependencies(
    df: DataFrame, visible_cols: Sequence[str], hidden_cols: Sequence[str]
) -> DataFrame:
    """Score every candidate dependency from one or two `visible_cols` to any other column.

    `rows_to_remove` is the minimum number of rows to delete for the dependency to hold (Kivinen
    and Mannila, 1995). `is_minimal` means it holds and no proper subset of the LHS is sufficient.
    """
    determinants = [*combinations(visible_cols, 1), *combinations(visible_cols, 2)]
    candidates = [
        (lhs, c)
        for lhs in determinants
        for c in (*visible_cols, *hidden_cols)
        if c not in lhs
    ]
    values_sql = ", ".join(f"('{','.join(lhs)}', '{rhs}')" for lhs, rhs in candidates)
    all_candidates = df.sparkSession.sql(f"VALUES {values_sql}").toDF("lhs", "rhs")
    # Profile each hidden column separately so a high-cardinality one does not inflate other batches.
    batches = [
        [c for c in candidates if c[1] in rhs_cols]
        for rhs_cols in (visible_cols, *zip(hidden_cols))
    ]
    scores = checkpoint(
        union_by_name(
            *(profile_dependencies(df, batch) for batch in batches if batch),
            all_candidates,
        )
        .groupBy("lhs", "rhs")
        .agg(
            F.expr("count(n_rows) AS n_groups"),
            F.expr("coalesce(sum(n_rows - n_agreeing), 0) AS rows_to_remove"),
        )
        .selectExpr("*", "rows_to_remove = 0 AS holds")
    )
    valid_determinants = scores.groupBy("rhs").agg(
        F.expr("collect_list(if(holds, lhs, NULL)) AS enough")
    )
    has_valid_subset = "arrays_overlap(array_remove(split(lhs, ','), lhs), enough)"
    return scores.join(valid_determinants, "rhs").selectExpr(
        *scores.columns, f"holds AND NOT {has_valid_subset} AS is_minimal"
    )


def derivable_bonuses(
    release: DataFrame, departments: DataFrame, titles: DataFrame, bonus_map: DataFrame
) -> DataFrame:
    """Infer bonuses by joining a `release` of `dept_name` and `title` to the lookup tables.

    Duplicate department names yield multiple candidates; a single candidate discloses the bonus.
    """
    join_keys = ["dept_name", "grade"]
    bonus_rules = bonus_map.join(departments, "dept_id").selectExpr(
        "dept_id AS bonus_dept_id", *join_keys, "bonus"
    )
    candidate_counts = bonus_rules.groupBy(*join_keys).agg(
        F.expr("count(1) AS n_candidates")
    )
    candidates = measure(null_safe_join(bonus_rules, candidate_counts, join_keys))
    return fan_out_join(
        with_grade(release, titles, "inner"), candidates, join_keys
    ).select(
        "emp_id",
        "bonus_dept_id",
        "dept_name",
        "title",
        "grade",
        "bonus",
        "n_candidates",
    )
