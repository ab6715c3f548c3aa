"""Incrementally apply the employee table's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.aggregates.guards import (
    MIN_GROUP_SIZE,
    PUBLISHED_COLUMN_NAMES,
    averages,
    group_totals,
    suppress_unless,
)
from reticent.operators.execution import run_concurrently
from reticent.operators.joins import union_by_name
from reticent.personnel.changes import merge_changes, without_superseded
from reticent.sources.store import Store
from reticent.streaming.live import LiveTable

AVERAGES_TABLE = "public/department_averages"
_TOTALS_TABLE = "restricted/department_totals"


class EmployeeUpdater:
    """Keeps `employees` up to date and appends invalid changes to `quarantine`.

    A late-arriving change can alter the effect of subsequent ones, so each affected key is
    recomputed from its original row and its non-superseded changes.
    """

    def __init__(self, store: Store, employees: DataFrame):
        self._store = store
        self._deciding = LiveTable(store, "deciding_changes", ["emp_id"])
        self.table = LiveTable(store, "employees", ["emp_id"])
        self.original = self.table.start_from(employees)

    def __call__(
        self, batch_df: DataFrame, version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Merge one batch and return the keys it may have changed, along with their new rows."""
        valid_changes = batch_df.filter("verdict = 'valid'").drop(
            "logged_at", "principal", "verdict"
        )
        effective_changes, _ = run_concurrently(
            self._store.spark,
            lambda: self._deciding.fold(version, valid_changes, without_superseded),
            lambda: self._store.write(
                "quarantine", batch_df.filter("verdict <> 'valid'"), version
            ),
        )
        affected_keys = effective_changes.select("emp_id").distinct()
        merged = merge_changes(self.table.matching(affected_keys, 0), effective_changes)
        return affected_keys, self.table.replace(version, affected_keys, merged)


class AverageUpdater:
    """Republishes department averages after each batch, suppressing groups smaller than `k`.

    Exact totals are stored separately and updated incrementally, by subtracting the affected
    employees' old rows and adding their new ones.
    """

    def __init__(self, store: Store, employees: DataFrame, k: int = MIN_GROUP_SIZE):
        self._store = store
        self._k = k
        self._employees = EmployeeUpdater(store, employees)
        store.write(
            _TOTALS_TABLE,
            group_totals(self._employees.original, ["dept_id"], "salary"),
            0,
        )

    def __call__(self, batch_df: DataFrame, version: int) -> None:
        affected_keys, new_rows = self._employees(batch_df, version)
        old_rows = self._employees.table.matching(affected_keys, version - 1)
        totals_and_deltas = union_by_name(
            self._store.read(_TOTALS_TABLE, max(version - 1, 0)),
            old_rows.selectExpr("dept_id", "-salary AS total", "-1 AS size"),
            new_rows.selectExpr("dept_id", "salary AS total", "1 AS size"),
        )
        totals = totals_and_deltas.groupBy("dept_id").agg(
            F.expr("sum(total) AS total"), F.expr("sum(size) AS size")
        )
        totals = self._store.write(_TOTALS_TABLE, totals.filter("size > 0"), version)
        guarded_averages = suppress_unless(averages(totals), f"size >= {self._k}")
        published = guarded_averages.select(
            "dept_id", *PUBLISHED_COLUMN_NAMES
        ).withColumnsRenamed(PUBLISHED_COLUMN_NAMES)
        self._store.write(AVERAGES_TABLE, published, version)
