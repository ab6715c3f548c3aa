"""Skew-resistant ranking and running aggregates.

A window sends each group to one task, which fails when one department or one service
account holds a third of the table. These operators range-partition the table into evenly
sized blocks regardless of group boundaries. Windows run within each block, and each block
receives a one-row carry-in that aggregates its first group over the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reticent.operators.execution import SizedCheckpoint, checkpoint_as_table, measure
from reticent.operators.joins import null_safe_join

# Approximate maximum rows sorted per task in `positions_by`, regardless of table size.
BLOCK_ROWS = 500_000

# SQL templates that combine a block-local running aggregate with its carry-in.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def _preceding_window_aggregates(
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    aggregates: dict[str, str],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: F.expr(aggregate).over(window) for name, aggregate in aggregates.items()
    }


def _compute_block_carry_in(
    blocks: DataFrame, keys: Sequence[str], aggregates: dict[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate each block's first and last groups over earlier blocks (up to two rows per block)."""
    group_key = f"struct({', '.join(keys)})"
    block_bounds = blocks.groupBy("_block").agg(
        F.expr(f"min({group_key}) AS _first"), F.expr(f"max({group_key}) AS _last")
    )
    totals = (
        blocks.join(F.broadcast(block_bounds), "_block")
        .filter(f"{group_key} = _first OR {group_key} = _last")
        .groupBy("_block", *keys)
        .agg(
            *(
                F.expr(f"{agg_func}({expr}) AS {name}")
                for name, (agg_func, expr) in aggregates.items()
            )
        )
    )
    carry_in_exprs = {
        f"_carried_{name}": f"{agg_func}({name})"
        for name, (agg_func, _) in aggregates.items()
    }
    return totals.withColumns(
        _preceding_window_aggregates(keys, ["_block"], carry_in_exprs)
    ).drop(*aggregates)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Each aggregate is a function name (`sum`, `min` or `max`) and an expression. For a group's
    first row, `sum` is 0 and the others are null. Null keys form a group. Ties in `order_by`
    are broken arbitrarily. If `keys` is empty, the whole table is one group.
    """
    if not keys:
        single_group = df.selectExpr("*", "0 AS _all")
        return with_preceding_aggregates(
            single_group, ["_all"], order_by, **aggregates
        ).drop("_all")
    partitioned = df.repartitionByRange(*keys, *order_by)
    # Range boundaries are sampled, so materialize the block IDs before they are used twice.
    blocks = measure(
        partitioned.selectExpr("*", "spark_partition_id() AS _block"), "_block > 0"
    )
    local_exprs = {
        name: f"{agg_func}({expr})" for name, (agg_func, expr) in aggregates.items()
    }
    running = blocks.rows.withColumns(
        _preceding_window_aggregates(["_block", *keys], order_by, local_exprs)
    )
    if blocks.count:
        carry_in = F.broadcast(_compute_block_carry_in(blocks.rows, keys, aggregates))
        running = null_safe_join(running, carry_in, ["_block", *keys], "left")
    else:
        running = running.selectExpr(
            "*", *(f"NULL AS _carried_{name}" for name in aggregates)
        )
    return running.selectExpr(
        *df.columns,
        *(
            f"{_COMBINE_TEMPLATES[agg_func].format(name, f'_carried_{name}')} AS {name}"
            for name, (agg_func, _) in aggregates.items()
        ),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, or across the table if `keys` is empty."""
    counted = with_preceding_aggregates(df, keys, order_by, _earlier=("sum", "1"))
    return counted.selectExpr(*df.columns, f"_earlier + 1 AS {name}")


def block_count(table: SizedCheckpoint) -> int:
    """Return the number of blocks needed to keep block size bounded as the table grows."""
    return table.count // BLOCK_ROWS + 1


def positions_by(table: SizedCheckpoint, key: str, column: str) -> DataFrame:
    """Return each row's `key` and 1-based global `position`, ordered by `column` and `key`.

    Rows are numbered in the block in which they were sorted, so they are shuffled only once.
    """
    order_by = list(dict.fromkeys([column, key]))
    partitioned = table.rows.select(*order_by).repartitionByRange(
        block_count(table), *order_by
    )
    numbered = checkpoint_as_table(
        partitioned.sortWithinPartitions(*order_by).selectExpr(
            key,
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _number",
        )
    )
    blocks = numbered.groupBy("_block").agg(
        F.expr("count(1) AS _size"), F.expr("max(_number) AS _last")
    )
    offsets = blocks.selectExpr(
        "_block", "sum(_size) OVER (ORDER BY _block) - _last AS _shift"
    )
    with_offsets = numbered.join(F.broadcast(offsets), "_block")
    return with_offsets.selectExpr(key, "_number + _shift AS position")


def top_n(
    df: DataFrame, n: int, order_by: Sequence[str | Column], rank_column: str = "rank"
) -> DataFrame:
    """Return the first `n` rows by `order_by`, ranked from 1. Each task emits only its top `n`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    fields = [
        *order_by,
        *(c for c in df.columns if c not in keys and c not in order_by),
    ]
    if len(fields) == 1:
        # A scalar allows hash aggregation, whereas a struct would force sort aggregation.
        agg_expr = F.expr(f"{agg_func}({fields[0]}) AS {fields[0]}")
        return df.groupBy(*keys).agg(agg_expr).select(*df.columns)
    selected = df.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({', '.join(fields)})) AS _row")
    )
    return selected.selectExpr(*(c if c in keys else f"_row.{c}" for c in df.columns))


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, using partial aggregation before the shuffle."""
    return _select_row_per_group(df, keys, order_by, "min")


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, using partial aggregation before the shuffle."""
    return _select_row_per_group(df, keys, order_by, "max")
