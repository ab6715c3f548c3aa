"""Apply a change log of inserts, updates and deletes to the employee table.

The result is equivalent to applying the changes sequentially, ordered by `ts` and `change_id`,
without replaying a key's history in a single task. Aggregations find the only changes that affect
the result: the last delete, the first insert after it and the last update of each column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reticent.operators.constraints import build_row_rules
from reticent.operators.execution import checkpoint_lookup_table
from reticent.operators.joins import null_safe_join, union_by_name
from reticent.operators.ordering import first_row_per_group, with_preceding_aggregates
from reticent.operators.rows import append_rows, update_rows
from reticent.sources.schemas import TABLES

VALUE_COLUMNS = ("full_name", "salary", "dept_id", "title")
ORDER_COLUMNS = ("ts", "change_id")
_ORDER_KEY = "struct(ts, change_id)"


def _writes_column_expr(column: str) -> str:
    return (
        f"(op = 'INSERT' OR op = 'UPDATE' AND array_contains(set_columns, '{column}'))"
    )


def _verdict_expr() -> str:
    cases = [
        "WHEN op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_op'"
    ]
    for rule in build_row_rules(TABLES["employees"]):
        applies_expr = _writes_column_expr(rule.column) if rule.column else "true"
        cases.append(f"WHEN {applies_expr} AND ({rule.is_broken}) THEN '{rule.name}'")
    return f"CASE {' '.join(cases)} ELSE 'valid' END"


def with_verdict(changes: DataFrame) -> DataFrame:
    """Add `verdict`: the first constraint violated by the values a change writes, or 'valid'."""
    return changes.selectExpr("*", f"{_verdict_expr()} AS verdict")


def filter_valid_changes(changes: DataFrame, op: str | None = None) -> DataFrame:
    """Return the changes that satisfy all constraints, optionally filtered by operation type."""
    valid_changes = changes.filter(f"{_verdict_expr()} = 'valid'")
    return valid_changes if op is None else valid_changes.filter(F.col("op") == op)


def find_new_hires(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the earliest valid insert for each key that is not already in `employees`."""
    inserts = filter_valid_changes(changes, "INSERT").select(
        "emp_id", *VALUE_COLUMNS, *ORDER_COLUMNS
    )
    return first_row_per_group(inserts, ["emp_id"], ORDER_COLUMNS).join(
        employees, "emp_id", "left_anti"
    )


def _last_update(column: str) -> Column:
    assignment = f"struct({_ORDER_KEY} AS place, {column} AS value)"
    return F.expr(
        f"max(if(op = 'UPDATE' AND {_writes_column_expr(column)}, {assignment}, NULL))"
    )


def apply_updates(
    employees: DataFrame, changes: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Apply the latest valid update to each of `columns` and add an `updates_applied` count."""
    updates = filter_valid_changes(changes, "UPDATE").filter(
        " OR ".join(map(_writes_column_expr, columns))
    )
    assignments = updates.groupBy("emp_id").agg(
        *(_last_update(column).alias(column) for column in columns),
        F.expr("count(DISTINCT change_id) AS updates_applied"),
    )
    return update_rows(employees, assignments, ["emp_id"]).fillna(
        0, ["updates_applied"]
    )


def _latest_per_key(changes: DataFrame) -> DataFrame:
    """Return each key's last delete position (`deleted`) and last updates (`set_<column>`)."""
    return changes.groupBy("emp_id").agg(
        F.expr(f"max(if(op = 'DELETE', {_ORDER_KEY}, NULL)) AS deleted"),
        *(_last_update(column).alias(f"set_{column}") for column in VALUE_COLUMNS),
    )


def without_superseded(changes: DataFrame) -> DataFrame:
    """Compact validated `changes`, dropping those that cannot take effect whatever arrives later."""
    is_last_update = " OR ".join(
        f"{_ORDER_KEY} = set_{column}.place" for column in VALUE_COLUMNS
    )
    return (
        null_safe_join(changes, _latest_per_key(changes), ["emp_id"])
        .filter(
            f"(deleted IS NULL OR {_ORDER_KEY} >= deleted) AND (op <> 'UPDATE' OR {is_last_update})"
        )
        .select(*changes.columns)
    )


def _build_inserted_rows(
    employees: DataFrame, changes: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return each available key's first insert after its last delete, with later updates applied."""
    inserts = changes.filter("op = 'INSERT'").select(
        "emp_id", *ORDER_COLUMNS, *VALUE_COLUMNS
    )
    candidates = null_safe_join(
        inserts, latest_changes.select("emp_id", "deleted"), ["emp_id"]
    )
    first_inserts = first_row_per_group(
        candidates.filter(f"deleted IS NULL OR {_ORDER_KEY} > deleted"),
        ["emp_id"],
        ORDER_COLUMNS,
    )
    existing_keys = employees.select("emp_id").join(
        latest_changes.filter("deleted IS NULL"), "emp_id", "left_semi"
    )
    return (
        first_inserts.join(existing_keys, "emp_id", "left_anti")
        .join(latest_changes.drop("deleted"), "emp_id")
        .selectExpr(
            "emp_id",
            *(
                f"if(set_{c}.place > {_ORDER_KEY}, set_{c}.value, {c}) AS {c}"
                for c in VALUE_COLUMNS
            ),
        )
    )


def merge_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge all valid changes into the employee table. Duplicate log rows have no effect.

    When the changes affect few keys, the table itself is not shuffled.
    """
    changes = filter_valid_changes(changes)
    latest_changes = checkpoint_lookup_table(_latest_per_key(changes))
    assignments = latest_changes.withColumnsRenamed(
        {f"set_{column}": column for column in VALUE_COLUMNS}
    )
    retained_rows = update_rows(employees, assignments, ["emp_id"]).filter(
        "deleted IS NULL"
    )
    return append_rows(
        retained_rows.drop("deleted"),
        _build_inserted_rows(employees, changes, latest_changes),
    )


def find_rejected_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return invalid changes and duplicate-key inserts, deduplicated and with their `verdict`.

    A key always exists after an insert, whether that insert was applied or rejected. An insert is
    therefore rejected if and only if the key's preceding insert or delete event is an insert, or
    there is no such event and the key was in the original table.
    """
    validated = with_verdict(changes)
    events = validated.filter("verdict = 'valid' AND op <> 'UPDATE'").dropDuplicates(
        ["change_id"]
    )
    events = with_preceding_aggregates(
        events, ["emp_id"], ORDER_COLUMNS, before=("max", "struct(ts, change_id, op)")
    )
    inserts = events.filter("op = 'INSERT'").withColumn(
        "verdict", F.lit("duplicate_key")
    )
    return union_by_name(
        validated.filter("verdict <> 'valid'").dropDuplicates(["change_id"]),
        inserts.filter("before.op = 'INSERT'"),
        inserts.filter("before IS NULL").join(employees, "emp_id", "left_semi"),
    ).drop("before")
