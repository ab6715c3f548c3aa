"""Run the full security review, or resume an interrupted run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reticent.errors import InputChanged
from reticent.operators.execution import with_small_broadcasts
from reticent.operators.joins import union_by_name
from reticent.plans import jobs
from reticent.sources.folders import create_marker, list_subdirs_with_marker
from reticent.sources.schemas import PERSONNEL_TABLES, POLICY_TABLES
from reticent.sources.store import Store
from reticent.sources.tables import fingerprint_table_files, read_tables

STAGES = (
    jobs.build_employee_database,
    jobs.view_bypass_remediation,
    jobs.role_hierarchy_change,
    jobs.split_release_linkage,
    jobs.randomized_release,
    jobs.dependency_inference_control,
    jobs.aggregate_inference_control,
)
_PUBLISHING_STAGES = (
    jobs.split_release_linkage,
    jobs.randomized_release,
    jobs.aggregate_inference_control,
)
_INPUT_TABLES = (*PERSONNEL_TABLES, *POLICY_TABLES, "cohort_members")
_STARTED = "_STARTED"


def _resolve_run_dir(store: Store, input_fingerprint: str, fresh: bool) -> str:
    """Return the latest run's directory, or create a new one if `fresh` is set or no run exists."""
    runs = list_subdirs_with_marker(store.spark, store.root, f"{_STARTED}*", "run-")
    if runs and not fresh:
        if runs[-1] not in list_subdirs_with_marker(
            store.spark, store.root, f"{_STARTED}-{input_fingerprint}"
        ):
            raise InputChanged(
                f"{store.path(runs[-1])} began on other input; start a fresh run"
            )
        return store.path(runs[-1])
    run_no = int(runs[-1].removeprefix("run-")) + 1 if runs else 1
    run_dir = store.path(f"run-{run_no:06d}")
    create_marker(store.spark, f"{run_dir}/{_STARTED}-{input_fingerprint}")
    return run_dir


@with_small_broadcasts
def security_review_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fresh: bool = False
) -> DataFrame:
    """Build the database and run the six access and inference jobs in order.

    Each stage writes to `<out_dir>/run-<n>/<stage>`, and its stored result marks it as complete.
    Stages share `run-<n>/releases`, so the keyed releases that expose the leak are withdrawn by
    the stage that remediates it. On restart, the review resumes the latest run at its first
    incomplete stage, unless the input files have changed. With `fresh`, it starts a new run that
    reuses nothing from earlier ones.
    """
    # Fail fast on any missing or mistyped column, before anything is written.
    read_tables(spark, data_dir, *_INPUT_TABLES)
    run_dir = _resolve_run_dir(
        Store(spark, out_dir),
        fingerprint_table_files(spark, data_dir, *_INPUT_TABLES),
        fresh,
    )
    summaries = []
    for stage_no, job in enumerate(STAGES, start=1):
        stage_store = Store(spark, f"{run_dir}/{job.__name__}")
        if not stage_store.exists(jobs.RESULT_TABLE):
            job_kwargs = (
                {"release_dir": f"{run_dir}/releases"}
                if job in _PUBLISHING_STAGES
                else {}
            )
            job(spark, data_dir, stage_store.root, **job_kwargs)
        result = stage_store.read(jobs.RESULT_TABLE)
        summaries.append(
            result.selectExpr(
                f"{stage_no} AS stage_no",
                f"'{job.__name__}' AS stage",
                "count(1) AS result_rows",
            )
        )
    return union_by_name(*summaries)
