"""Inference attacks that recover salaries from aggregates that meet the minimum group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reticent.aggregates.guards import MIN_GROUP_SIZE, averages, group_totals
from reticent.functions.money import (
    WIDE_MONEY,
    total_difference,
    truncated_mean,
    truncation_error,
)
from reticent.operators.joins import union_by_name


def run_tracker_attack(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tracker: str,
    k: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Recover the total of each group smaller than `k` from four sums that pass the size check.

    For a group C and a `tracker` condition T, the sums over "C or T" and "C or not T" count
    everyone once and C twice (Denning, Denning and Schwartz, 1979).
    """
    tracker_stats_sql = (
        f"struct(count_if({tracker}) AS n_in, count_if(NOT ({tracker})) AS n_out,"
        f" sum(if({tracker}, {value_col}, 0)) AS sum_in, sum(if({tracker}, 0, {value_col})) AS sum_out)"
    )
    small_groups = (
        df.groupBy(*keys)
        .agg(F.expr(f"{tracker_stats_sql} AS cell"))
        .filter(f"cell.n_in + cell.n_out < {k}")
        .withColumn("whole", df.selectExpr(tracker_stats_sql).scalar())
    )
    query_sizes = [
        "whole.n_in + cell.n_out",
        "whole.n_out + cell.n_in",
        "whole.n_in",
        "whole.n_out",
    ]
    size_check_sql = " AND ".join(
        f"{n} BETWEEN {k} AND whole.n_in + whole.n_out - {k}" for n in query_sizes
    )

    def build_amount_sql(amount: str, alias: str) -> str:
        return f"CAST(if(is_recoverable, {amount}, NULL) AS {WIDE_MONEY}) AS {alias}"

    tracker_sums = small_groups.selectExpr(
        "*", f"{size_check_sql} AS is_recoverable"
    ).selectExpr(
        "*",
        build_amount_sql("whole.sum_in + cell.sum_out", "sum_with_tracker"),
        build_amount_sql("whole.sum_out + cell.sum_in", "sum_with_complement"),
    )
    difference_sql = (
        "sum_with_tracker + sum_with_complement - whole.sum_in - whole.sum_out"
    )
    return tracker_sums.selectExpr(
        "*", build_amount_sql(difference_sql, "recovered_sum")
    ).drop("cell", "whole")


def margin_leaks(
    df: DataFrame,
    margin_col: str,
    detail_col: str,
    value_col: str,
    k: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Find published margins where subtracting the published groups isolates fewer than `k` people."""
    margins = (
        group_totals(df, [margin_col, detail_col], value_col)
        .withColumn("mean", truncated_mean("total", "size"))
        .groupBy(margin_col)
        .agg(
            F.expr("sum(total) AS total"),
            F.expr("sum(size) AS size"),
            F.expr(f"sum(if(size >= {k}, size, 0)) AS shown_size"),
            F.expr(f"sum(if(size >= {k}, mean * size, 0)) AS shown_total"),
        )
        .filter(f"size >= {k} AND size - shown_size BETWEEN 1 AND {k - 1}")
    )
    return averages(margins).select(
        margin_col,
        F.expr("size - shown_size AS hidden_people"),
        F.expr(f"CAST(mean * size - shown_total AS {WIDE_MONEY}) AS inferred_total"),
        truncation_error("size + shown_size").alias("error_bound"),
    )


def republication_leaks(
    staff: DataFrame, hires: DataFrame, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Find `hires` whose salary can be inferred from the change in their department's average.

    Hires are aggregated by `hire_date` first, so the window for the running totals has one row
    per department and calendar day regardless of department size.
    """
    daily_totals = (
        union_by_name(staff.select("dept_id", "salary"), hires)
        .groupBy("dept_id", "hire_date")
        .agg(
            *map(
                F.expr,
                ["sum(salary) AS total", "count(1) AS size", "min(emp_id) AS emp_id"],
            )
        )
    )
    preceding_window = (
        Window.partitionBy("dept_id")
        .orderBy(F.asc_nulls_first("hire_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    single_hire_days = daily_totals.withColumns(
        {
            f"{column}_before": F.sum(column).over(preceding_window)
            for column in ("total", "size")
        }
    ).filter(f"size = 1 AND size_before >= {k}")
    published_means = single_hire_days.withColumns(
        {
            "mean_before": truncated_mean("total_before", "size_before"),
            "mean_after": truncated_mean("total_before + total", "size_before + 1"),
        }
    )
    inferred_salary = total_difference(
        "mean_after", "size_before + 1", "mean_before", "size_before"
    )
    return published_means.select(
        "emp_id",
        "dept_id",
        "hire_date",
        "size_before",
        inferred_salary.alias("inferred_salary"),
    )
