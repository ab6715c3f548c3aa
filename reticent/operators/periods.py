"""Operators on half-open periods [`valid_from`, `valid_to`); a null `valid_to` is unbounded."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reticent.operators.execution import SizedCheckpoint, measure
from reticent.operators.joins import fan_out_join, union_by_name
from reticent.operators.ordering import first_row_per_group, with_preceding_aggregates

PERIOD_COLUMNS = ["valid_from", "valid_to"]
NON_EMPTY_PERIOD = "valid_to IS NULL OR valid_from < valid_to"
_OVERLAP_EXPRS = {
    "valid_from": "greatest(head.valid_from, tail.valid_from)",
    "valid_to": "least(head.valid_to, tail.valid_to)",
}

# Maximum periods per key for a range join; keys with more use a sweep-line algorithm.
MAX_JOINED_PERIODS = 128


def join_overlapping(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two period tables on `keys`, returning the intersection of each overlapping pair."""
    other_columns = dict.fromkeys(
        c for c in left.columns + right.columns if c not in PERIOD_COLUMNS
    )
    joined = left.alias("head").join(right.alias("tail"), list(keys))
    overlap_exprs = (f"{expr} AS {name}" for name, expr in _OVERLAP_EXPRS.items())
    return joined.selectExpr(*other_columns, *overlap_exprs).filter(NON_EMPTY_PERIOD)


def checkpoint_right_periods(periods: DataFrame, step: int = 1) -> SizedCheckpoint:
    """Checkpoint periods for use as the right side of `fan_out_overlapping`."""
    return measure(
        periods.withColumnsRenamed({name: f"tail_{name}" for name in PERIOD_COLUMNS}),
        step=step,
    )


def fan_out_overlapping(
    left: DataFrame, right: SizedCheckpoint, keys: Sequence[str]
) -> DataFrame:
    """Like `join_overlapping`, for keys that have many rows on both sides."""
    overlap_exprs = {
        "valid_from": F.greatest("valid_from", "tail_valid_from"),
        "valid_to": F.least("valid_to", "tail_valid_to"),
    }
    joined = fan_out_join(left, right, keys).withColumns(overlap_exprs)
    return joined.drop("tail_valid_from", "tail_valid_to").filter(NON_EMPTY_PERIOD)


def _merge_periods(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent periods per (`src`, `dst`).

    `is_new` marks merged periods that are not already in `existing`.
    """
    window = Window.partitionBy("src", "dst").orderBy("valid_from")
    end_micros = F.expr(f"coalesce(unix_micros(valid_to), {2**63 - 1})")
    max_preceding_end = F.max(end_micros).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        F.unix_micros("valid_from") <= max_preceding_end, None
    ).otherwise(F.col("valid_from"))
    existing_end = F.max(F.when(F.expr("is_known AND valid_from = since"), end_micros))
    # Many paths share an end time; only the one with the earliest start needs to be sorted.
    earliest = candidates.groupBy("src", "dst", "valid_to").agg(
        F.expr("min(valid_from) AS valid_from")
    )
    return (
        union_by_name(
            existing.selectExpr("src", "dst", *PERIOD_COLUMNS, "true AS is_known"),
            earliest,
        )
        .withColumn("opens", merged_start)
        .withColumn("since", F.max("opens").over(window))
        .groupBy("src", "dst", "since")
        .agg(
            F.max_by("valid_to", end_micros),
            ~existing_end.eqNullSafe(F.max(end_micros)),
        )
        .toDF("src", "dst", *PERIOD_COLUMNS, "is_new")
    )


def reachable_periods(edges: DataFrame) -> DataFrame:
    """Return the maximal periods in which `dst` is reachable from `src`, excluding self-pairs.

    Periods are merged after every iteration, which minimizes the rows per pair regardless of how
    many paths connect it. The first phase uses pointer jumping along each node's latest-ending
    outgoing edge. This traverses large cycles in few iterations and covers most of what other
    paths could add. The second phase extends only new periods, along both edges and jumps.
    """

    def extend_paths(paths: DataFrame, links: SizedCheckpoint) -> DataFrame:
        prefixes = paths.selectExpr("src", "dst AS via", *PERIOD_COLUMNS)
        return fan_out_overlapping(prefixes, links, ["via"]).drop("via")

    edges = edges.filter("src <> dst").select("src", "dst", *PERIOD_COLUMNS)
    with_sort_key = edges.selectExpr("*", "-unix_micros(valid_to) AS ending")
    jumps = first_row_per_group(with_sort_key, ["src"], ["ending", "valid_from"]).drop(
        "ending"
    )
    paths, steps = measure(edges), count(1)
    links = [checkpoint_right_periods(edges.withColumnRenamed("src", "via"))]
    while paths.count:
        step = next(steps)
        links.append(
            checkpoint_right_periods(jumps.withColumnRenamed("src", "via"), step)
        )
        candidates = extend_paths(paths.rows, links[-1]).filter("src <> dst")
        paths = measure(_merge_periods(paths.rows, candidates), "is_new", step)
        checkpointed_jumps = links[-1].rows.select(
            "via", "dst", "tail_valid_from", "tail_valid_to"
        )
        jumps = extend_paths(
            checkpointed_jumps.toDF("src", "dst", *PERIOD_COLUMNS), links[-1]
        )
    candidates = extend_paths(paths.rows, links[0])
    all_links = measure(union_by_name(*(table.rows for table in links)))
    for step in steps:
        paths = measure(
            _merge_periods(paths.rows, candidates.filter("src <> dst")), "is_new", step
        )
        if not paths.count:
            return paths.rows.drop("is_new")
        candidates = extend_paths(paths.rows.filter("is_new"), all_links)


def periods_where(states: DataFrame, keys: Sequence[str], condition: str) -> DataFrame:
    """Return the maximal contiguous periods during which `condition` holds.

    `states` has one row per key and `ts`, and each row is valid until the next row for that key.
    """
    flagged = states.selectExpr(*keys, "ts", f"{condition} AS holds")
    with_valid_to = with_preceding_aggregates(
        flagged, keys, [F.desc("ts")], valid_to=("min", "if(holds, NULL, ts)")
    )
    periods = (
        with_valid_to.filter("holds")
        .groupBy(*keys, "valid_to")
        .agg(F.expr("min(ts) AS valid_from"))
    )
    return periods.select(*keys, *PERIOD_COLUMNS)


def compute_flag_deltas(
    periods: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Compute the net change in active periods with and without `flag`, per key and `ts`."""
    boundaries = periods.selectExpr(
        *keys, flag, "stack(2, valid_from, 1, valid_to, -1) AS (ts, step)"
    )
    return (
        boundaries.filter("ts IS NOT NULL")
        .groupBy(*keys, "ts")
        .agg(
            F.expr(f"sum(if({flag}, step, 0)) AS flagged_step"),
            F.expr(f"sum(if({flag}, 0, step)) AS plain_step"),
        )
    )


def with_open_counts(
    deltas: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `n_flagged` and `n_plain`, the counts of active periods after each row.

    The counts are running totals of the deltas from `compute_flag_deltas`.
    """
    preceding_totals = with_preceding_aggregates(
        deltas,
        keys,
        order_by,
        n_flagged=("sum", "flagged_step"),
        n_plain=("sum", "plain_step"),
    )
    return preceding_totals.withColumns(
        {
            "n_flagged": F.expr("n_flagged + flagged_step"),
            "n_plain": F.expr("n_plain + plain_step"),
        }
    )


def flags_at(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    flag: str,
    max_joined_periods: int = MAX_JOINED_PERIODS,
) -> DataFrame:
    """Look up the boolean `flag` of the periods active for each point's key at its `ts`.

    Each point is returned at least once per matching value, or once with null if nothing matches.
    Most keys have few periods and use a range join. For hot keys that would compare every point
    with every period, so they use a sweep line over the sorted points and period boundaries.
    """
    checkpointed = measure(periods.dropna(subset=list(keys)))
    hot_keys = measure(
        checkpointed.rows.groupBy(*keys).count().filter(f"count > {max_joined_periods}")
    )
    if not hot_keys.count:
        return _flags_by_join(points, checkpointed.lookup, keys, flag)
    inputs = (points, checkpointed.rows)
    join_inputs = (df.join(hot_keys.lookup, list(keys), "left_anti") for df in inputs)
    sweep_inputs = (df.join(hot_keys.lookup, list(keys), "left_semi") for df in inputs)
    combined = union_by_name(
        _flags_by_join(*join_inputs, keys, flag),
        _flags_by_sweep(*sweep_inputs, keys, flag),
    )
    return combined.select(*points.columns, flag)


def _flags_by_join(
    points: DataFrame, periods: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    # Use null-safe keys, as in `null_safe_join`, so that AQE can split a skewed key.
    key_condition = " AND ".join(f"point.{key} <=> period.{key}" for key in keys)
    join_condition = F.expr(
        f"{key_condition} AND valid_from <= ts AND (valid_to IS NULL OR ts < valid_to)"
    )
    joined = points.alias("point").join(periods.alias("period"), join_condition, "left")
    return joined.select("point.*", flag)


def _flags_by_sweep(
    points: DataFrame, periods: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    timeline = union_by_name(
        compute_flag_deltas(periods, keys, flag).selectExpr("*", "false AS is_point"),
        points.selectExpr(
            "*", "true AS is_point", "0L AS flagged_step", "0L AS plain_step"
        ),
    )
    with_counts = with_open_counts(timeline, keys, ["ts", "is_point"]).filter(
        "is_point"
    )
    active_flags = "array_compact(array(if(n_flagged > 0, true, NULL), if(n_plain > 0, false, NULL)))"
    return with_counts.selectExpr(
        *points.columns, f"explode_outer({active_flags}) AS {flag}"
    )
