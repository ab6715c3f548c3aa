"""Validate the primary key, not-null and length constraints that Parquet does not enforce."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import checkpoint_lookup_table
from reticent.operators.joins import null_safe_join
from reticent.sources.schemas import TableSchema

DUPLICATE_KEY = "duplicate_key"

# Short column aliases used in rule names.
_RULE_COLUMN_ALIASES = {"full_name": "name"}


class Rule(NamedTuple):
    """A row-level validation rule. `column` is the column it checks, or None for the key rule."""

    name: str
    column: str | None
    is_broken: str


def build_row_rules(table: TableSchema) -> list[Rule]:
    """Build the row-level validation rules for `table`, in priority order."""
    rules = [
        Rule("null_key", None, " OR ".join(f"{column} IS NULL" for column in table.key))
    ]
    for column in table.required:
        rules.append(
            Rule(
                f"null_{_RULE_COLUMN_ALIASES.get(column, column)}",
                column,
                f"{column} IS NULL",
            )
        )
    for column, limit in table.max_length.items():
        too_long = f"char_length({column}) > {limit}"
        rules.append(
            Rule(f"long_{_RULE_COLUMN_ALIASES.get(column, column)}", column, too_long)
        )
    return rules


def count_violations(df: DataFrame, table: TableSchema) -> DataFrame:
    """Count violating rows (`n_rows`) per key and violated `rule_name` in a single shuffle."""
    count_exprs = {DUPLICATE_KEY: f"nullif(count({', '.join(table.key)}), 1)"}
    count_exprs.update(
        {rule.name: f"count_if({rule.is_broken})" for rule in build_row_rules(table)}
    )
    counts_df = df.groupBy(*table.key).agg(
        *(F.expr(f"{expr} AS {rule}") for rule, expr in count_exprs.items())
    )
    return counts_df.unpivot(
        table.key, list(count_exprs), "rule_name", "n_rows"
    ).filter("n_rows > 0")


def with_broken_rule(df: DataFrame, table: TableSchema) -> DataFrame:
    """Add `broken_rule`: the first rule that the row violates, or null if the row is valid.

    Only the keys are shuffled, unless there are too many duplicate keys to broadcast.
    """
    duplicate_keys_df = (
        df.groupBy(*table.key).agg(F.expr("count(1) AS _copies")).filter("_copies > 1")
    )
    when_clauses = " ".join(
        f"WHEN {rule.is_broken} THEN '{rule.name}'" for rule in build_row_rules(table)
    )
    return null_safe_join(
        df, checkpoint_lookup_table(duplicate_keys_df), table.key, "left"
    ).selectExpr(
        *df.columns,
        f"CASE {when_clauses} WHEN _copies > 1 THEN '{DUPLICATE_KEY}' END AS broken_rule",
    )
