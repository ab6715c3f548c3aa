"""Derive targets from the catalog and match entries and requests against them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reticent.operators.joins import union_by_name
from reticent.operators.periods import PERIOD_COLUMNS

COLUMN_KEYS = ["object_name", "column_name"]
TARGET_KEYS = ["privilege", *COLUMN_KEYS]
ENTRY_KEYS = ["principal", *TARGET_KEYS]
PATTERN_KEYS = ["privilege", "entry_object", "entry_column"]


def view_rows(catalog: DataFrame) -> DataFrame:
    """Return all catalog rows of objects that are marked as a view in at least one row."""
    views = catalog.filter("object_kind = 'view'").select("object_name")
    return catalog.join(views, "object_name", "left_semi")


def select_targets(catalog_columns: DataFrame) -> DataFrame:
    """Return the SELECT target for each of the given catalog columns."""
    return catalog_columns.selectExpr("'SELECT' AS privilege", *COLUMN_KEYS)


def all_targets(catalog: DataFrame) -> DataFrame:
    """Return every target that can be allowed or denied."""
    objects = catalog.select("object_name").distinct()
    write_privileges_expr = "explode(array('INSERT', 'UPDATE', 'DELETE')) AS privilege"
    return union_by_name(
        select_targets(catalog),
        objects.selectExpr(write_privileges_expr, "object_name", "'*' AS column_name"),
        catalog.sparkSession.sql("VALUES ('CREATE VIEW', '*', '*')").toDF(*TARGET_KEYS),
    )


def with_match_patterns(df: DataFrame) -> DataFrame:
    """Explode each row into the (`entry_object`, `entry_column`) patterns that match its target.

    There are at most four, so enumerating them turns wildcard matching into an equi-join.
    """
    return df.selectExpr(
        "*", "explode(array_distinct(array(object_name, '*'))) AS entry_object"
    ).selectExpr(
        "*", "explode(array_distinct(array(column_name, '*'))) AS entry_column"
    )


def as_rules(entries: DataFrame) -> DataFrame:
    """Convert entries to rules: `holder`, match pattern, `is_deny` and validity period, if any."""
    return entries.selectExpr(
        "principal AS holder",
        "privilege",
        "object_name AS entry_object",
        "column_name AS entry_column",
        "op = 'DENY' AS is_deny",
        *(column for column in PERIOD_COLUMNS if column in entries.columns),
    )


def with_covering_entries(targets: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each target to the entries that cover it, in `as_rules` format."""
    return with_match_patterns(targets).join(as_rules(entries), PATTERN_KEYS)


def explode_accesses(requests: DataFrame, *columns: str) -> DataFrame:
    """Explode requests into one row per access. A request with no accesses gets one null access."""
    return requests.selectExpr(*columns, "inline_outer(touches)")


def _index_by_access(targets: DataFrame) -> DataFrame:
    """Key each target by every access that matches it, keeping its own column as `named_column`.

    An access matches the identical target, and SELECT on `*` matches every column of its object.
    """
    other_columns = [column for column in targets.columns if column != "column_name"]
    return targets.selectExpr(
        *other_columns,
        "column_name AS named_column",
        "explode(array_distinct(array(column_name, '*'))) AS column_name",
    )


def named_targets(
    accesses: DataFrame, targets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Resolve each access to the `targets` it matches, including their other columns.

    With a left join, an unmatched access is kept with a null `column_name`.
    """
    joined = accesses.join(_index_by_access(targets), TARGET_KEYS, how)
    return joined.drop("column_name").withColumnRenamed("named_column", "column_name")


def resolve_columns(
    accesses: DataFrame, catalog_columns: DataFrame, how: str = "inner"
) -> DataFrame:
    """Resolve each access to the rows of `catalog_columns` that it requests to read."""
    return named_targets(
        accesses, catalog_columns.selectExpr("'SELECT' AS privilege", "*"), how
    )
