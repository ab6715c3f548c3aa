"""Streaming jobs.

Each job streams a log from `data_dir` and writes its output and checkpoints to `out_dir`.
Restarting with the same directories resumes from the last checkpoint. Late data, duplicates,
batch boundaries and restarts do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reticent.access.audit_log import REQUEST_COLUMNS, AuditLog
from reticent.access.policy import Policy
from reticent.access.requests import Authorizer
from reticent.dependencies.closure import Dependencies
from reticent.linkage import pseudonyms
from reticent.linkage.releases import PSEUDONYM_MAP_PATH
from reticent.personnel.changes import filter_valid_changes, with_verdict
from reticent.sources.store import Store
from reticent.sources.tables import read_table, read_tables, stream_table
from reticent.streaming.alerts import BurstMonitor, SessionMonitor
from reticent.streaming.batches import TriggerConfig, run_stream
from reticent.streaming.employees import AVERAGES_TABLE, AverageUpdater, EmployeeUpdater
from reticent.streaming.permissions import (
    PolicyEntryUpdater,
    ReaderUpdater,
    compact_logs,
)

AVAILABLE_NOW = TriggerConfig()


def _stream_requests(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    requests = stream_table(spark, data_dir, "access_requests", pace.files_per_batch)
    return requests.select(*REQUEST_COLUMNS, "touches").dropDuplicates(["request_id"])


def _stream_changes(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    changes = stream_table(spark, data_dir, "employee_changes", pace.files_per_batch)
    return with_verdict(changes.dropDuplicates(["change_id"]))


def stream_authorize_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Evaluate incoming requests and append each decision to `decisions` exactly once."""
    store = Store(spark, out_dir)
    authorizer = Authorizer(Policy.read(spark, data_dir))

    def append_decisions(batch_df: DataFrame, version: int) -> None:
        evaluated = authorizer.decide(AuditLog.of_batch(batch_df))
        decisions = evaluated.select("request_id", "ts", "principal", "decision")
        store.write("decisions", decisions, version)

    run_stream(_stream_requests(spark, data_dir, pace), store, append_decisions, pace)
    return store.read_appended("decisions")


def stream_refusal_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert when a principal is refused five times within a ten-minute window."""
    store = Store(spark, out_dir)
    monitor = BurstMonitor(store, Authorizer(Policy.read(spark, data_dir)))
    requests = _stream_requests(spark, data_dir, pace).filter("principal IS NOT NULL")
    run_stream(requests, store, monitor, pace)
    return monitor.table.read()


def stream_session_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert when a session's individually safe requests jointly reveal sensitive data."""
    store = Store(spark, out_dir)
    monitor = SessionMonitor(
        store, Dependencies(read_table(spark, data_dir, "object_columns"))
    )
    run_stream(_stream_requests(spark, data_dir, pace), store, monitor, pace)
    return monitor.alerts()


def stream_policy_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the table of active grants and denials from the policy log."""
    store = Store(spark, out_dir)
    updater = PolicyEntryUpdater(store)
    log = stream_table(spark, data_dir, "policy_log", pace.files_per_batch)
    run_stream(compact_logs(log), store, updater, pace)
    return updater.table.read()


def stream_sensitive_readers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track which users can read each sensitive column as roles and permissions change."""
    store = Store(spark, out_dir)
    updater = ReaderUpdater(
        store, *read_tables(spark, data_dir, "db_principals", "object_columns")
    )
    logs = [
        stream_table(spark, data_dir, name, pace.files_per_batch)
        for name in ("policy_log", "membership_log")
    ]
    run_stream(compact_logs(*logs), store, updater, pace)
    return updater.table.read()


def stream_employee_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Merge the CDC stream of inserts, updates and deletes into the employee table."""
    store = Store(spark, out_dir)
    updater = EmployeeUpdater(store, read_table(spark, data_dir, "employees"))
    run_stream(_stream_changes(spark, data_dir, pace), store, updater, pace)
    return updater.table.read().drop("label_compartments")


def stream_guarded_averages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update department averages from employee changes, suppressing groups smaller than three."""
    store = Store(spark, out_dir)
    updater = AverageUpdater(store, read_table(spark, data_dir, "employees"))
    run_stream(_stream_changes(spark, data_dir, pace), store, updater, pace)
    return store.read(AVERAGES_TABLE)


def stream_pseudonym_assignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Assign pseudonyms to each new hire when the insert arrives, and never regenerate them."""
    store = Store(spark, out_dir)
    initial_map = store.write(
        PSEUDONYM_MAP_PATH, read_table(spark, data_dir, "admin_map"), version=0
    )

    def append_pseudonyms(batch_df: DataFrame, version: int) -> None:
        store.write(
            PSEUDONYM_MAP_PATH,
            pseudonyms.build_random_map(
                pseudonyms.find_unmapped_keys(batch_df, initial_map)
            ),
            version,
        )

    changes = stream_table(spark, data_dir, "employee_changes", pace.files_per_batch)
    hires = filter_valid_changes(changes, "INSERT").select("emp_id").dropDuplicates()
    run_stream(hires, store, append_pseudonyms, pace)
    return pseudonyms.flag_new_rows(
        store.read_appended(PSEUDONYM_MAP_PATH), initial_map
    )
