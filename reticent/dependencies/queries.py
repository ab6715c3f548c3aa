"""Reports on data disclosure through functional dependencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reticent.access.audit_log import REQUEST_COLUMNS, AuditLog
from reticent.access.policy import Policy
from reticent.dependencies import profiling
from reticent.dependencies.closure import Dependencies
from reticent.dependencies.inference import RequestInference, find_derivable_secrets
from reticent.operators.execution import run_concurrently
from reticent.personnel.lookups import get_job_positions, with_lookups
from reticent.sources.tables import read_table, read_tables

_EMPLOYEES_AND_LOOKUPS = ("employees", "departments", "titles", "bonus_map")

ASSUMED_DEPENDENCIES = [
    (["title"], "grade"),
    (["dept_name", "grade"], "bonus"),
    (["dept_name"], "division"),
    (["dept_name", "title"], "salary"),
]
VISIBLE_COLUMNS = ["dept_id", "dept_name", "division", "grade", "title"]
HIDDEN_COLUMNS = ["salary", "bonus"]


def _load_request_inference(
    spark: SparkSession, data_dir: str, kept: Sequence[str] = ("request_id",)
) -> RequestInference:
    audit_log, dependencies = run_concurrently(
        spark,
        lambda: AuditLog.read(spark, data_dir, kept),
        lambda: Dependencies(read_table(spark, data_dir, "object_columns")),
    )
    return RequestInference(audit_log, dependencies)


def fd_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested attributes and their closure for each logged request."""
    decisions = _load_request_inference(spark, data_dir).verdicts()
    return decisions.select("request_id", "attributes", "closure", "n_inferred")


def fd_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject requests that include or determine sensitive attributes, and list those attributes."""
    decisions = _load_request_inference(spark, data_dir).verdicts()
    return decisions.select(
        "request_id", "decision", "asked_sensitive", "inferred_sensitive"
    )


def fd_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each single attribute or lookup object whose removal makes a rejected request safe."""
    return _load_request_inference(spark, data_dir).repairs()


def cumulative_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when a principal's individually safe requests first combine to disclose sensitive data."""
    return _load_request_inference(spark, data_dir, REQUEST_COLUMNS).first_disclosures()


def user_inference_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensitive attributes that each user can derive from everything they may read."""
    policy = Policy.read(spark, data_dir)
    return find_derivable_secrets(policy, policy.beside_roles(Dependencies))


def fd_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the assumed dependencies against the data and return the violating values."""
    enriched_employees = with_lookups(
        *read_tables(spark, data_dir, *_EMPLOYEES_AND_LOOKUPS)
    )
    violations = profiling.find_violations(enriched_employees, ASSUMED_DEPENDENCIES)
    return violations.withColumnRenamed("rhs", "rule_name").drop("lhs")


def fd_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover exact and approximate dependencies from visible columns to other columns."""
    enriched_employees = with_lookups(
        *read_tables(spark, data_dir, *_EMPLOYEES_AND_LOOKUPS)
    )
    return profiling.discover_dependencies(
        enriched_employees, VISIBLE_COLUMNS, HIDDEN_COLUMNS
    )


def fd_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hidden bonuses from released department names and titles using the lookup tables."""
    employees, departments, *lookups = read_tables(
        spark, data_dir, *_EMPLOYEES_AND_LOOKUPS
    )
    return profiling.derivable_bonuses(
        get_job_positions(employees, departments), departments, *lookups
    )
