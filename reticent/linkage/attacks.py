"""Linkage attacks that re-join two releases by a shared key or by row position.

Values are aggregated before each join, so a frequent value never causes join fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import checkpoint, run_concurrently, measure
from reticent.operators.joins import null_safe_join, union_by_name
from reticent.operators.ordering import block_count, positions_by


def _rows_with_unique_key(release: DataFrame, on: Sequence[str]) -> DataFrame:
    non_key_columns = ", ".join(
        column for column in release.columns if column not in on
    )
    return (
        release.dropna(subset=list(on))
        .groupBy(*on)
        .agg(
            F.expr("count(1) AS _copies"),
            F.expr(f"first(struct({non_key_columns})) AS _row"),
        )
        .filter("_copies = 1")
        .select(*on, "_row.*")
    )


def join_on_unique_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join rows whose key `on` occurs exactly once in each release; null keys never match."""
    return _rows_with_unique_key(left, on).join(
        _rows_with_unique_key(right, on), list(on)
    )


def rows_with_shared_key(
    releases: DataFrame, release_column: str, on: str
) -> DataFrame:
    """Return rows whose key `on` occurs in another release, with `n_candidates` matches there."""
    counts = checkpoint(
        releases.dropna(subset=[on]).groupBy(on, release_column).count()
    )
    totals = counts.groupBy(on).agg(F.expr("sum(count) AS total"))
    match_counts = counts.join(totals, on).selectExpr(
        on, release_column, "total - count AS n_candidates"
    )
    return null_safe_join(
        releases, match_counts.filter("n_candidates > 0"), [on, release_column]
    )


def _value_counts(release: DataFrame, side: str) -> DataFrame:
    string_df = release.selectExpr(
        *(f"string({column}) AS {column}" for column in release.columns)
    )
    values = string_df.unpivot([], release.columns, f"{side}_column", "value")
    return (
        values.dropna()
        .groupBy("value", f"{side}_column")
        .agg(F.expr(f"count(1) AS n_{side}"))
    )


def profile_join_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count join matches for every pair of `left` and `right` columns, compared as strings."""
    matches = _value_counts(left, "left").join(_value_counts(right, "right"), "value")
    candidates = ", ".join(
        f"('{a}', '{b}')" for a in left.columns for b in right.columns
    )
    group_keys = ["left_column", "right_column"]
    return (
        union_by_name(
            matches, left.sparkSession.sql(f"VALUES {candidates}").toDF(*group_keys)
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("count(value) AS shared_values"),
            F.expr("coalesce(sum(n_left * n_right), 0) AS matching_pairs"),
            F.expr("count(value) > 0 AS is_linkable"),
        )
    )


def alignment_scores(
    people: DataFrame, key: str, sort_orders: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Score how accurately row position links two sorted releases, for each of `sort_orders`.

    Each order names the sort column of each release; `key` breaks ties. Releases sorted by the
    same column align perfectly. Every other column is ranked with a distributed sort.
    """
    columns = sorted(
        {column for a, b in sort_orders.values() if a != b for column in (a, b)}
    ) or [key]
    table = measure(people.select(*dict.fromkeys([key, *columns])))
    rankings = run_concurrently(
        people.sparkSession,
        *(partial(positions_by, table, key, column) for column in columns),
    )
    ranked = union_by_name(
        *(df.withColumn("sorted_by", F.lit(c)) for c, df in zip(columns, rankings))
    )
    by_person = ranked.repartition(len(columns) * block_count(table), key).groupBy(key)
    positions = by_person.agg(
        *(
            F.expr(f"max(if(sorted_by = '{c}', position, NULL)) AS by_{c}")
            for c in columns
        )
    )
    shift_exprs = {
        name: "0" if a == b else f"abs(by_{a} - by_{b})"
        for name, (a, b) in sort_orders.items()
    }
    totals_sql = ", ".join(
        f"struct('{name}' AS sort_order, count(1) AS n_rows, count_if({shift} = 0) AS n_correct,"
        f" coalesce(sum({shift}), 0) AS total_shift)"
        for name, shift in shift_exprs.items()
    )
    return positions.selectExpr(f"array({totals_sql}) AS totals").selectExpr(
        "inline(totals)"
    )
