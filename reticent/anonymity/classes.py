"""Disclosure risk metrics for a table's equivalence classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import spread
from reticent.operators.joins import union_by_name


def small_equivalence_classes(
    df: DataFrame, quasi_ids: Sequence[str], k: int, *agg_exprs: str
) -> DataFrame:
    """Return classes with fewer than `k` rows, with `class_size` and the `agg_exprs` aggregates."""
    classes = df.groupBy(*quasi_ids).agg(
        *map(F.expr, ["count(1) AS class_size", *agg_exprs])
    )
    return classes.filter(f"class_size < {k}")


def homogeneous_classes(
    df: DataFrame,
    quasi_ids: Sequence[str],
    sensitive_col: str,
    k: int,
    min_diversity: int,
) -> DataFrame:
    """Return classes with at least `k` rows but fewer than `min_diversity` distinct values.

    These classes are k-anonymous but violate l-diversity, so they can disclose `sensitive_col`
    (Machanavajjhala et al., 2007). Each row has `class_size`, `n_values`, and the most frequent
    value as `top_value` with its `top_count`.
    """
    return (
        df.groupBy(*quasi_ids, sensitive_col)
        .count()
        .groupBy(*quasi_ids)
        .agg(
            F.expr("sum(count) AS class_size"),
            F.expr("count(1) AS n_values"),
            F.expr(
                f"min(struct(-count, {sensitive_col})).{sensitive_col} AS top_value"
            ),
            F.expr("max(count) AS top_count"),
        )
        .filter(f"class_size >= {k} AND n_values < {min_diversity}")
    )


def risk_per_subset(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Count classes, unique people and people in classes under `k` for each subset of `columns`.

    A single cube over the distinct rows scores all non-empty subsets. Each subset is encoded as
    a bitmask of its excluded columns, as in `grouping_id`.
    """
    classes = (
        spread(df.groupBy(*columns).count())
        .cube(*columns)
        .agg(F.expr("grouping_id() AS left_out"), F.expr("sum(count) AS size"))
    )
    n_subsets = 2 ** len(columns) - 1
    all_subsets = df.sparkSession.range(n_subsets, numPartitions=1).toDF("left_out")
    name_exprs = [
        f"if(getbit(left_out, {len(columns) - position}) = 0, '{column}', NULL)"
        for position, column in enumerate(columns, start=1)
    ]
    return (
        union_by_name(classes.filter(f"left_out < {n_subsets}"), all_subsets)
        .groupBy("left_out")
        .agg(
            F.expr("count(size) AS n_classes"),
            F.expr("count_if(size = 1) AS unique_people"),
            F.expr(f"sum(if(size < {k}, size, 0)) AS people_below_k"),
        )
        .selectExpr(f"concat_ws(',', {', '.join(name_exprs)}) AS quasi_ids", "*")
        .drop("left_out")
    )
