"""Full-domain generalization: each column is generalized to one level for the whole table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import checkpoint, checkpoint_lookup_table, spread
from reticent.operators.joins import null_safe_join

# Maps each output column to one string expression per level, from finest to coarsest.
Hierarchies = Mapping[str, Sequence[Column]]


def _find_minimal_levels(
    class_counts: DataFrame, k: int, max_dropped: Fraction
) -> tuple[dict[str, int] | None, int]:
    """Return the best generalization levels (None if none qualify) and the dropped row count."""
    quasi_ids = class_counts.drop("count").columns
    level_columns = [f"{name}_level" for name in quasi_ids]
    candidates = spread(class_counts)
    for name in quasi_ids:
        other_columns = [column for column in candidates.columns if column != name]
        candidates = candidates.selectExpr(
            *other_columns, f"posexplode({name}) AS ({name}_level, {name})"
        )
    # Safe to collect: one row per combination of levels, regardless of table size.
    scores = (
        candidates.groupBy(*level_columns, *quasi_ids)
        .agg(F.expr("sum(count) AS size"))
        .groupBy(F.array(*level_columns).alias("levels"))
        .agg(
            F.expr(f"sum(if(size < {k}, size, 0)) AS dropped"),
            F.expr("sum(size) AS n_rows"),
        )
        .collect()
    )
    qualifying = [
        score for score in scores if score.dropped <= max_dropped * score.n_rows
    ]
    if not qualifying:
        return None, max((score.n_rows for score in scores), default=0)
    best = min(
        qualifying,
        key=lambda score: (sum(score.levels), score.dropped, score.levels[::-1]),
    )
    return dict(zip(quasi_ids, best.levels, strict=True)), best.dropped


def generalize(
    df: DataFrame, key_col: str, hierarchies: Hierarchies, k: int, max_dropped: Fraction
) -> tuple[DataFrame, int]:
    """Return minimally generalized `k`-anonymous records and the number of dropped rows.

    A combination of levels qualifies if the fraction of rows in classes under `k` is at most
    `max_dropped`. The lowest sum of levels is selected, with ties broken by fewest dropped rows,
    then by finest level from the last column to the first. The output has `key_col` and each
    generalized column with its `<name>_level`. If no combination qualifies, all rows are dropped.
    """
    hierarchy_values = df.select(
        key_col, *(F.array(*exprs).alias(name) for name, exprs in hierarchies.items())
    )
    class_counts = checkpoint(hierarchy_values.groupBy(*hierarchies).count())
    levels, n_dropped = _find_minimal_levels(class_counts, k, max_dropped)
    selected_levels = levels or dict.fromkeys(hierarchies, 0)
    value_exprs = [
        f"{name}[{level}] AS {name}" for name, level in selected_levels.items()
    ]
    records = hierarchy_values.selectExpr(
        key_col,
        *value_exprs,
        *(f"{level} AS {name}_level" for name, level in selected_levels.items()),
    )
    if levels is None:
        return records.limit(0), n_dropped
    classes = class_counts.groupBy(*map(F.expr, value_exprs)).agg(
        F.expr("sum(count) AS size")
    )
    small_classes = checkpoint_lookup_table(classes.filter(f"size < {k}"))
    return (
        null_safe_join(records, small_classes, list(hierarchies), "left_anti"),
        n_dropped,
    )
