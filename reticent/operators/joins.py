"""Shared join and union helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import SizedCheckpoint, checkpoint, measure, spread

# Approximate maximum rows per key, from each side, that one task pairs in a many-to-many join.
TILE_ROWS = 1000

# A join with at most this many matches per row does not justify a shuffle to rebalance it.
_SMALL_GROUP_ROWS = 4

# Keys with at most this many links are expanded directly, without choosing a join order.
LOW_DEGREE_THRESHOLD = 64

_MASK_COLUMN = "_link_mask"


def null_safe_join(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, matching `groupBy` semantics.

    Use this to attach group-level values to rows. Unlike a window, it never requires a whole
    group in one task: the null-safe keys put a shuffle directly under both sides of the join,
    which is the plan shape adaptive query execution (AQE) needs to split a skewed key.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = df.join(
        groups.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def fan_out_join(
    left: DataFrame,
    right: SizedCheckpoint,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run an inner join whose output is far larger than its inputs, e.g. members times grants.

    AQE cannot detect this skew because the inputs for the hot key are small. A small right side
    is broadcast, and the left side is repartitioned first if the fan-out may be high. Otherwise
    each hot key is salted into a grid of tiles, and each input row is replicated across one row
    or column of that grid.
    """
    if right.is_small:
        # Data small enough to broadcast can be counted in one task, avoiding a shuffle.
        right_df = right.rows.filter(right.condition).coalesce(1)
        fan_outs = right_df.groupBy(*keys).agg(F.expr("count(1) AS _n"))
        has_high_fan_out = (
            right.count > _SMALL_GROUP_ROWS
            and not fan_outs.filter(f"_n > {_SMALL_GROUP_ROWS}").isEmpty()
        )
        return (spread(left) if has_high_fan_out else left).join(
            right.lookup, list(keys)
        )
    sides = {"left": checkpoint(left), "right": right.lookup}
    tagged_keys = union_by_name(
        *(df.selectExpr(*keys, f"1 AS _{side}") for side, df in sides.items())
    )
    salt_counts = tagged_keys.groupBy(*keys).agg(
        *(F.expr(f"ceil(count(_{side}) / {tile_rows}) AS _n_{side}") for side in sides)
    )
    salt_counts = measure(salt_counts.filter("_n_left * _n_right > 1")).lookup
    salted_keys = [*keys, "_left", "_right"]

    def salt_side(this_side: str, other_side: str) -> DataFrame:
        columns = sides[this_side].columns
        with_counts = (
            sides[this_side]
            .join(salt_counts, list(keys), "left")
            .fillna(1, ["_n_left", "_n_right"])
        )
        salt_expr = (
            f"pmod(xxhash64({', '.join(columns)}), _n_{this_side}) AS _{this_side}"
        )
        replicate_expr = f"explode(sequence(0L, _n_{other_side} - 1)) AS _{other_side}"
        return spread(
            with_counts.selectExpr(*columns, salt_expr, replicate_expr), *salted_keys
        )

    return (
        salt_side("left", "right")
        .join(salt_side("right", "left"), salted_keys)
        .drop("_left", "_right")
    )


def _link_bit_expr(via: str) -> str:
    return f"shiftleft(1L, int(xxhash64({via}) & 63))"


def build_link_masks(
    links: DataFrame, endpoint_keys: Sequence[str], via: str
) -> DataFrame:
    """Build a 64-bit Bloom filter of the `via` values for each endpoint in `links`."""
    return links.groupBy(*endpoint_keys).agg(
        F.expr(f"bit_or({_link_bit_expr(via)}) AS {_MASK_COLUMN}")
    )


def join_through(
    pairs: DataFrame,
    left: SizedCheckpoint,
    right: SizedCheckpoint,
    via: str,
    degree_threshold: int = LOW_DEGREE_THRESHOLD,
) -> DataFrame:
    """Join each pair to every `via` linked to one endpoint in `left` and the other in `right`.

    The endpoint keys are the columns each link table shares with `pairs`. For example, this finds
    the roles that a user holds and that have an entry on a column. Expanding all roles of a service
    account for each of its columns is quadratic, as is expanding all holders of a popular column
    for each of its users, so each pair is joined from its lower-degree endpoint first.

    `pairs` may include the Bloom filters from `build_link_masks` for `right`. Most unmatched links
    of `left` are then filtered out before the shuffle.
    """

    def get_join_keys(links: SizedCheckpoint) -> list[str]:
        return [column for column in links.rows.columns if column in pairs.columns]

    def compute_degrees(links: SizedCheckpoint, name: str) -> DataFrame:
        return links.rows.groupBy(*get_join_keys(links)).agg(
            F.expr(f"count(1) AS {name}")
        )

    def join_links(
        df: DataFrame, first: SizedCheckpoint, second: SizedCheckpoint
    ) -> DataFrame:
        candidates = df.join(first.lookup, get_join_keys(first))
        if second is right and _MASK_COLUMN in df.columns:
            candidates = candidates.filter(
                f"({_MASK_COLUMN} & {_link_bit_expr(via)}) <> 0"
            )
        return candidates.drop(_MASK_COLUMN).join(
            second.lookup, [via, *get_join_keys(second)]
        )

    hot_keys = measure(
        compute_degrees(left, "_n_left").filter(f"_n_left > {degree_threshold}")
    )
    if not hot_keys.count:
        return join_links(pairs, left, right)
    # Join order is only chosen for pairs with hot keys. A semi join selects them early in the plan.
    hot_pairs = pairs.join(hot_keys.lookup, get_join_keys(left), "left_semi").join(
        hot_keys.lookup, get_join_keys(left)
    )
    with_degrees = checkpoint(
        hot_pairs.join(
            measure(compute_degrees(right, "_n_right")).lookup, get_join_keys(right)
        )
    )
    return union_by_name(
        join_links(
            pairs.join(hot_keys.lookup, get_join_keys(left), "left_anti"), left, right
        ),
        join_links(with_degrees.filter("_n_left <= _n_right"), left, right),
        join_links(with_degrees.filter("_n_left > _n_right"), right, left),
    ).drop("_n_left", "_n_right")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
