"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access.catalog import (
    COLUMN_KEYS,
    TARGET_KEYS,
    resolve_columns,
    explode_accesses,
)
from reticent.functions.times import to_utc_ntz
from reticent.operators.joins import null_safe_join

# HyperLogLog with 2^13 registers: at most 8 KiB, and a standard error of 1.2%.
_REGISTER_BITS = 13

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000


def monthly_reader_sketches(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build an HLL `sketch` of the principals who requested each column in each `month`.

    Accesses are aggregated by their logged target first, so `*` wildcards are expanded on the
    sketches rather than on the raw rows.
    """
    monthly_requests = requests.filter("principal IS NOT NULL").select(
        F.date_format(to_utc_ntz("ts"), "yyyy-MM").alias("month"),
        # Hash the principal because the sketch ignores empty strings.
        F.xxhash64("principal").alias("reader"),
        "touches",
    )
    per_target = (
        explode_accesses(monthly_requests, "month", "reader")
        .groupBy("month", *TARGET_KEYS)
        .agg(F.hll_sketch_agg("reader", _REGISTER_BITS).alias("sketch"))
    )
    per_column = resolve_columns(per_target, catalog.select(*COLUMN_KEYS)).groupBy(
        *COLUMN_KEYS, "month"
    )
    return per_column.agg(F.hll_union_agg("sketch").alias("sketch"))


def reader_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct principals per column and `period` (each month, plus 'all').

    Sketches from several runs may be passed together, even if their logs overlap.
    """
    periods = sketches.selectExpr(
        *COLUMN_KEYS, "explode(array(month, 'all')) AS period", "sketch"
    )
    return periods.groupBy(*COLUMN_KEYS, "period").agg(
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_principals")
    )


def decile_bounds(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the group `size` and an approximate `upper_bound` per group and `decile` (1 to 9).

    The quantile sketch uses doubles, which cannot represent every amount exactly, so a second
    pass maps each estimate back to an exact value from the group.
    """
    quantiles = [decile / 10 for decile in range(1, 10)]
    group_stats = df.groupBy(*keys).agg(
        F.count(value_col).alias("size"),
        F.percentile_approx(
            F.expr(f"double({value_col})"), quantiles, _QUANTILE_ACCURACY
        ).alias("bounds"),
    )
    estimates = group_stats.selectExpr(
        *keys, "size", "posexplode(bounds) AS (place, estimate)"
    )
    exact_values = df.selectExpr(*keys, value_col, f"double({value_col}) AS estimate")
    return (
        null_safe_join(exact_values, estimates, [*keys, "estimate"])
        .groupBy(*keys, F.expr("place + 1 AS decile"), "size")
        .agg(F.expr(f"max({value_col}) AS upper_bound"))
    )
