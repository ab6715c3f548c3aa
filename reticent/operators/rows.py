"""Insert, alter, update and delete operations, each returning a new DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reticent.operators.joins import union_by_name


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognize as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).limit(0).select(*null_columns)


def append_rows(
    table: DataFrame, new_rows: DataFrame, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Append `new_rows`, filling missing columns with their default (evaluated per row) or null."""
    unknown_columns = [
        column for column in new_rows.columns if column not in table.columns
    ]
    if unknown_columns:
        raise ValueError(f"the table has no column named {', '.join(unknown_columns)}")
    default_columns = {
        name: value
        for name, value in (defaults or {}).items()
        if name not in new_rows.columns
    }
    return union_by_name(table, new_rows.withColumns(default_columns))


def add_columns(table: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add null-filled columns of the given types."""
    return table.selectExpr(
        "*", *(f"CAST(NULL AS {dtype}) AS {c}" for c, dtype in column_types.items())
    )


def update_rows(table: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `updates` to the rows that match on `keys`. Expects at most one update per key.

    Each updated column is given as a struct of the same name that holds the new `value`. A null
    struct leaves the column unchanged, while a struct with a null `value` clears it. Columns that
    exist only in `updates` are passed through.
    """
    update_columns = [
        c for c in updates.columns if c in table.columns and c not in keys
    ]
    aliases = {column: f"_new_{column}" for column in update_columns}
    joined = table.join(updates.withColumnsRenamed(aliases), list(keys), "left")
    update_exprs = {
        old: F.expr(f"if({new} IS NULL, {old}, {new}.value)")
        for old, new in aliases.items()
    }
    return joined.withColumns(update_exprs).drop(*aliases.values())


def delete_rows(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Delete rows that match a row of `keys_df` on all of its columns."""
    return table.join(keys_df.distinct(), keys_df.columns, "left_anti").select(
        *table.columns
    )
