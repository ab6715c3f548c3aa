"""Averages with small-cell suppression, and totals with Laplace noise.

A minimum group size only prevents direct disclosure. Two published groups that differ by one
person still reveal that person's value; `reticent.aggregates.attacks` finds such cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.functions.money import MONEY, truncated_mean
from reticent.functions.secrets import hmac_sha256, laplace_noise
from reticent.operators.joins import null_safe_join, union_by_name

MIN_GROUP_SIZE = 3

# Output column names for salary averages published after suppression.
PUBLISHED_COLUMN_NAMES = {"mean": "safe_avg_salary", "size": "group_size"}


def group_totals(df: DataFrame, keys: Sequence[str], value_sql: str) -> DataFrame:
    """Return each group's `total` and `size`. Nulls are not counted, as they add no anonymity."""
    return df.groupBy(*keys).agg(
        F.expr(f"sum({value_sql}) AS total"), F.expr(f"count({value_sql}) AS size")
    )


def averages(totals: DataFrame) -> DataFrame:
    """Replace the `total` from `group_totals` with the exact `mean`, truncated to four decimals."""
    return totals.withColumn("mean", truncated_mean("total", "size")).drop("total")


def suppress_unless(df: DataFrame, condition: str) -> DataFrame:
    """Null out `mean` and `size` unless `condition` holds. Rows are kept; sizes would leak information."""
    return df.withColumns(
        {c: F.expr(f"if({condition}, {c}, NULL)") for c in ("mean", "size")}
    )


def guarded_averages(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    k: int = MIN_GROUP_SIZE,
    person: str | None = None,
    mean_type: str = MONEY,
) -> DataFrame:
    """Return the `mean` and `size` of each group, both null if it has fewer than `k` people.

    Each row counts as one person unless `person` names a person ID column. In that case `size`
    counts distinct people, the mean is still over rows, and rows with a null ID are ignored.
    """
    if person is None:
        totals = group_totals(df, keys, value_col).selectExpr("*", "size AS n_rows")
    else:
        per_person = group_totals(
            df, [*keys, person], f"if({person} IS NULL, NULL, {value_col})"
        )
        totals = per_person.groupBy(*keys).agg(
            F.expr("sum(total) AS total"),
            F.expr("sum(size) AS n_rows"),
            F.expr("count_if(size > 0) AS size"),
        )
    mean = truncated_mean("total", "n_rows", mean_type).alias("mean")
    return suppress_unless(totals.select(*keys, mean, "size"), f"size >= {k}")


def with_complementary_suppression(
    df: DataFrame,
    margin_col: str,
    detail_col: str,
    value_col: str,
    k: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute margin and detail averages, with suppression to prevent differencing attacks.

    If the small groups of a margin total fewer than `k` people, subtracting the published groups
    from the margin would isolate them, so the smallest remaining group is also suppressed. Rows
    have `is_margin` and a `status`: 'small', 'complement' or 'shown'.
    """
    cells = group_totals(df, [margin_col, detail_col], value_col)
    margins = cells.groupBy(margin_col).agg(
        F.expr("sum(total) AS total"),
        F.expr("sum(size) AS size"),
        F.expr(f"sum(if(size < {k}, size, 0)) AS n_hidden"),
        F.expr(f"min(if(size >= {k}, struct(size, {detail_col}), NULL)) AS smallest"),
    )
    unsafe_margins = margins.filter(f"n_hidden BETWEEN 1 AND {k - 1}").select(
        margin_col, "smallest"
    )
    groups = union_by_name(
        margins.selectExpr(margin_col, "total", "size", "true AS is_margin"),
        null_safe_join(cells, unsafe_margins, [margin_col], "left").selectExpr(
            "*", "false AS is_margin"
        ),
    )
    status = f"""CASE WHEN size < {k} THEN 'small'
                      WHEN smallest = struct(size, {detail_col}) THEN 'complement' ELSE 'shown' END"""
    labelled = groups.selectExpr(
        "is_margin", margin_col, detail_col, f"{status} AS status", "total", "size"
    )
    return suppress_unless(averages(labelled), "status = 'shown'")


def noisy_totals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bounds: tuple[int, int],
    epsilon: float,
    secret: str,
    release: str,
) -> DataFrame:
    """Compute `noisy_count` and `noisy_sum` per group (Dwork, McSherry, Nissim and Smith, 2006).

    Values are clamped to `bounds`, and each statistic gets half of `epsilon`. The noise is a
    keyed function of release, group and statistic, so repeated queries cannot average it out.
    Use a new `release` name when the data changes, or differencing two releases cancels the
    noise. No privacy budget is tracked across releases and the set of groups is public, so this
    is not a formal differential privacy guarantee.
    """
    low, high = bounds
    if epsilon <= 0 or low > high:
        raise ValueError(
            "epsilon must be positive and bounds must be in ascending order"
        )
    totals = group_totals(
        df,
        keys,
        f"nvl2({value_col}, least(greatest({value_col}, {low}), {high}), NULL)",
    )
    statistics = {
        "noisy_count": ("size", 1),
        "noisy_sum": ("total", max(map(abs, bounds))),
    }
    for name, (exact_col, sensitivity) in statistics.items():
        hmac_message = F.to_json(
            F.struct(F.lit(release).alias("release"), F.lit(name).alias("of"), *keys)
        )
        noise = laplace_noise("digest", sensitivity * len(statistics) / epsilon)
        totals = totals.withColumn(
            "digest", hmac_sha256(df.sparkSession, secret, hmac_message)
        )
        totals = totals.withColumn(
            name, F.expr(f"double(coalesce({exact_col}, 0))") + noise
        )
    return totals.select(*keys, *statistics)
